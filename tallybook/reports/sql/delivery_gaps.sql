WITH logs AS (
    SELECT regexp_extract(file_name, '(?s)^(.*?)\d{8}_\d{4}', 1) AS series,
           replace(regexp_extract(file_name, '\d{8}_\d{4}'), '_', 'T') || '00' AS compact
    FROM landing_files WHERE ends_with(file_name, '.json.gz')
), slots AS (
    SELECT DISTINCT series, timezone('UTC', @run_time(compact) - INTERVAL 7 HOUR) AS gap_end FROM logs
), gaps AS (
    SELECT series, lag(gap_end) OVER (PARTITION BY series ORDER BY gap_end) AS gap_start, gap_end FROM slots
)
SELECT *, CAST((epoch(gap_end) - epoch(gap_start)) / 60 AS BIGINT) AS gap_minutes FROM gaps WHERE gap_minutes > 360
