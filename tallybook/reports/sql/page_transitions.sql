WITH paths AS (
    SELECT list(page_id ORDER BY second, record_id) AS pages FROM @visit_records() WHERE page_id <> ''
    GROUP BY track_id, visit
), steps AS (
    SELECT unnest(list_prepend(NULL, pages)) AS from_page, unnest(list_append(pages, NULL)) AS to_page FROM paths
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE from_page IS DISTINCT FROM to_page GROUP BY 1, 2
