SELECT file_name, count(reason) AS faults, count(*) FILTER (reason = 'malformed') = 0 AS can_extract,
       count(reason) = 0 AS can_archive, min(line_no) AS first_line, arg_min(reason, line_no) AS first_reason
FROM @pending_files() LEFT JOIN (SELECT * FROM @parsed_lines() WHERE reason IS NOT NULL) USING (file_name)
GROUP BY 1
