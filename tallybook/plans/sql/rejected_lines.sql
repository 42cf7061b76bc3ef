SELECT file_name, line_no, payload, reason FROM @parsed_lines() WHERE reason IS NOT NULL
