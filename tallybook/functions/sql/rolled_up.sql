SELECT date, track_id, page_id, search_term, block_id, region, platform,
       max(position) AS max_position, count(*) AS count_event
FROM $1 GROUP BY ALL
