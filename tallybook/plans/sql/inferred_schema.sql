WITH objects AS (
    SELECT file_name, count(*) AS objects FROM @line_kinds() WHERE kind = 'object' GROUP BY 1
), fields AS (
    SELECT file_name, field, list_sort(list(DISTINCT json_type) FILTER (json_type <> 'null')) AS types,
           count(*) FILTER (json_type <> 'null') AS filled, count(*) FILTER (json_type = 'null') AS nulls
    FROM @log_fields() GROUP BY ALL
)
SELECT file_name, field, CASE
           WHEN filled = 0 THEN 'null' WHEN len(types) = 1 THEN types[1]
           WHEN types = ['fraction', 'integer'] THEN 'fraction' ELSE 'mixed' END AS inferred_type,
       filled, fields.nulls, objects - filled - fields.nulls AS absent
FROM fields JOIN objects USING (file_name)
