-- The typed impression of each log object.
WITH objects AS (
    SELECT file_name, line_no, date, map_concat(
        MAP {'track_id': '', 'page_id': '', 'block_id': '', 'search_term': '', 'platform': '', 'region': '0'},
        fields) AS filled,
        filled['search_term'] AS search_term, filled['position'] AS position, filled['region'] AS region
    FROM @parsed_lines() WHERE kind = 'object'
)
SELECT file_name, line_no, date, filled['track_id'] AS track_id, filled['page_id'] AS page_id,
       filled['block_id'] AS block_id, term AS search_term, @integer(position) AS position,
       @integer(region) AS region, filled['platform'] AS platform
FROM @with_terms(objects)
