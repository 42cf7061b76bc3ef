SELECT date, track_id, page_id, search_term, block_id, region, platform, count(*) AS row_count,
       count(DISTINCT (max_position, count_event)) AS distinct_rows,
       date IS NULL OR region IS NULL OR track_id || page_id || search_term || block_id || platform IS NULL
           AS has_null_key,
       max(max_position) AS max_position, CAST(sum(count_event) AS BIGINT) AS count_event
FROM stored_totals GROUP BY ALL HAVING count(*) > 1
