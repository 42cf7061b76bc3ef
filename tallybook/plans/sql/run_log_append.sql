WITH requests AS (SELECT request_id, CAST(@run_time(ts_nodash) AS DATE) AS dt, dag_id FROM run_requests)
SELECT *, CASE
    WHEN dt IS NULL OR dag_id IS NULL THEN 'invalid'
    WHEN EXISTS (FROM run_log WHERE run_log.dt = requests.dt AND run_log.dag_id = requests.dag_id) THEN 'exists'
    WHEN request_id > min(request_id) OVER (PARTITION BY dt, dag_id) THEN 'repeated'
    ELSE 'inserted' END AS status
FROM requests
