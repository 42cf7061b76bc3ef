WITH files AS (SELECT file_name, list(payload ORDER BY line_no) AS payloads FROM log_lines GROUP BY 1)
SELECT file_name, first(file_name) OVER (PARTITION BY payloads ORDER BY landed_at, file_name) AS original,
       len(payloads) AS lines
FROM files JOIN landing_files USING (file_name) QUALIFY original <> file_name
