-- The log lines with their kind. DuckDB also takes trailing commas, NaN and Infinity, which JSON does not.
SELECT *, CASE
    WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
    WHEN NOT json_valid(payload)
      OR regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
          THEN 'malformed'
    WHEN regexp_matches(payload, '^\s*\{') THEN 'object'
    ELSE 'skipped' END AS kind
FROM log_lines
