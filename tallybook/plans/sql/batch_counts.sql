WITH rollups AS (
    SELECT file_name, count(DISTINCT (date, track_id, page_id, search_term, block_id, region, platform)) AS keys
    FROM @clean_lines() GROUP BY 1
)
SELECT file_name, count(kind) AS lines, count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'object') AS objects, count(*) FILTER (kind = 'skipped') AS skipped,
       count(*) FILTER (kind = 'malformed') AS malformed,
       count(*) FILTER (kind = 'object' AND coalesce(fluentd_time, '') = '') AS missing_times,
       count(*) FILTER (fluentd_time <> '' AND instant IS NULL) AS bad_times,
       coalesce(any_value(keys), 0) AS rollup_rows
FROM landing_files LEFT JOIN @parsed_lines() USING (file_name) LEFT JOIN rollups USING (file_name)
WHERE ends_with(file_name, '.json.gz') GROUP BY 1
