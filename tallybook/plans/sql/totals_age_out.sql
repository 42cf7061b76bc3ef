SELECT @local_week(date) AS week, page_id, search_term, block_id, region, platform,
       count(DISTINCT nullif(track_id, '')) AS tracks, max(max_position) AS max_position,
       CAST(sum(count_event) AS BIGINT) AS count_event
FROM stored_totals WHERE date < (SELECT max(date) FROM stored_totals) - INTERVAL 672 HOUR GROUP BY ALL
