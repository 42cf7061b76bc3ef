SELECT field, json_type, count(*) AS occurrences, count(DISTINCT file_name) AS files, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, first(file_name ORDER BY landed_at, file_name) AS first_file
FROM @log_fields() JOIN landing_files USING (file_name) GROUP BY ALL
