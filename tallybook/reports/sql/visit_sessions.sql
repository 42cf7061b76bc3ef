SELECT track_id, min(instant) AS visit_start, max(instant) AS visit_end, count(*) AS impressions,
       count(DISTINCT nullif(term, '')) AS terms, max(@integer(position)) AS max_position,
       first(page_id ORDER BY second, record_id) AS entry_page, last(page_id ORDER BY second, record_id) AS exit_page
FROM @visit_records() GROUP BY track_id, visit
