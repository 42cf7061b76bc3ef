-- The core archive columns of each log object that has no fault.
SELECT file_name, fields, utc_day AS date, coalesce(fields['track_id'], '') AS track_id,
       coalesce(fields['page_id'], '') AS page_id, coalesce(fields['block_id'], '') AS block_id,
       coalesce(fields['search_term'], '') AS search_term, coalesce(fields['position'], '') AS position,
       small_region AS region, coalesce(fields['platform'], '') AS platform
FROM @parsed_lines() WHERE kind = 'object' AND reason IS NULL
