WITH slots AS (
    SELECT strftime(@run_time(ts_nodash) + INTERVAL 7 HOUR, '%Y%m%d_%H%M') AS slot, count(*) AS requests
    FROM run_requests GROUP BY 1
)
SELECT slot, file_name, requests FROM slots JOIN landing_files ON contains(file_name, slot)
WHERE ends_with(file_name, '.json.gz')
