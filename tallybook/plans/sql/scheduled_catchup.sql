WITH files AS (
    SELECT file_name, @local_day(landed_at)
        + CAST(CAST(timezone('UTC', landed_at) + INTERVAL 7 HOUR AS TIME) > TIME '08:40' AS INT) AS run_date
    FROM @pending_files()
), keys AS (
    SELECT run_date, (date, track_id, page_id, search_term, block_id, region, platform) AS key, count(*) AS events
    FROM (SELECT * FROM @clean_lines() JOIN files USING (file_name) UNION ALL BY NAME FROM stored_totals) GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY run_date NULLS FIRST) AS place FROM keys
)
SELECT run_date, files, CAST(coalesce(sum(events), 0) AS BIGINT) AS events,
       count(*) FILTER (place = 1) AS keys_inserted, count(*) FILTER (place > 1) AS keys_updated
FROM (SELECT run_date, count(*) AS files FROM files GROUP BY 1) LEFT JOIN placed USING (run_date) GROUP BY ALL
