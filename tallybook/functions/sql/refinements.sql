WITH steps AS (
    SELECT track_id, lag(term) OVER track AS from_term, term AS to_term, second - lag(second) OVER track AS pause
    FROM @records() WHERE track_id <> '' AND term <> '' AND instant IS NOT NULL
    WINDOW track AS (PARTITION BY track_id ORDER BY second, record_id)
)
SELECT from_term, to_term, count(*) AS refinements, count(DISTINCT track_id) AS tracks, avg(pause) AS mean_seconds
FROM steps WHERE from_term <> to_term AND pause <= 300 GROUP BY ALL
