-- The log lines with their kind, fields, times and fault.
WITH maps AS (
    SELECT file_name, line_no, map_from_entries(list((field, text))) AS fields FROM @log_fields() GROUP BY ALL
), lines AS (
    SELECT *, fields['fluentd_time'] AS fluentd_time, fields['region'] AS logged_region
    FROM @line_kinds() LEFT JOIN maps USING (file_name, line_no)
)
SELECT *, TRY_CAST(@integer(logged_region) AS TINYINT) AS small_region, CASE
    WHEN kind = 'malformed' THEN 'malformed'
    WHEN kind = 'skipped' THEN 'not_object'
    WHEN fluentd_time IS NOT NULL AND instant IS NULL THEN 'bad_time'
    WHEN logged_region IS NOT NULL AND small_region IS NULL THEN 'bad_region' END AS reason
FROM @with_times(lines)
