SELECT date, track_id, page_id, search_term, block_id, region, platform,
       max(max_position) AS max_position, CAST(sum(count_event) AS BIGINT) AS count_event
FROM $1 GROUP BY ALL
