WITH cleaned AS (
    SELECT * REPLACE (term AS search_term, @integer(region) AS region, @integer(position) AS position) FROM @records()
)
SELECT * FROM @rolled_up(cleaned)
