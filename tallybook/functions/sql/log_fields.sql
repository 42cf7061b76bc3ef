-- The last value of each top-level key of each log object.
SELECT file_name, line_no, entry.key AS field, entry.value ->> '$' AS text, CASE entry.type
    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
    WHEN 'DOUBLE' THEN 'fraction' ELSE lower(entry.type) END AS json_type
FROM @line_kinds() AS line, json_each(if(kind = 'object', payload, '{}')) AS entry
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY file_name, line_no, entry.key)
