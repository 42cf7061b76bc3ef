SELECT CAST(grouping(day, region, platform, page_id) AS INT) AS level, day, region, platform, page_id,
       CAST(coalesce(sum(count_event), 0) AS BIGINT) AS impressions, count(DISTINCT nullif(track_id, '')) AS tracks,
       max(max_position) AS max_position
FROM (SELECT *, @local_day(date) AS day FROM stored_totals)
GROUP BY CUBE (day, region, platform, page_id) HAVING count(*) > 0
