SELECT file_name,
       regexp_extract(file_name, '^\.*') || regexp_replace(ltrim(file_name, '.'), '(\.[^.]*){1,2}$', '') AS stem,
       ends_with(file_name, '.json.gz') AS is_log,
       slot,
       timezone('UTC', @run_time(compact) - INTERVAL 7 HOUR) AS slot_time,
       size_bytes,
       landed_at
FROM (
    SELECT *, nullif(regexp_extract(file_name, '\d{8}_\d{4}'), '') AS slot, replace(slot, '_', 'T') || '00' AS compact
    FROM landing_files
)
