WITH cleaned AS (
    SELECT * REPLACE (term AS search_term, @integer(region) AS region, @integer(position) AS position)
    FROM @records() WHERE @local_day(date) BETWEEN '2025-03-17' AND '2025-03-23'
)
SELECT * FROM stored_totals WHERE date IS NULL OR @local_day(date) NOT BETWEEN '2025-03-17' AND '2025-03-23'
UNION ALL SELECT * FROM @rolled_up(cleaned)
