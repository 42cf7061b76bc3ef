WITH lists AS (
    SELECT day, track_id, page_id, block_id, platform, term, max(place) AS deepest, count(DISTINCT place) AS seen
    FROM (SELECT *, @integer(position) AS place FROM @records())
    WHERE day IS NOT NULL AND track_id <> '' AND place >= 1 GROUP BY ALL
)
SELECT page_id, block_id, platform, count(*) AS lists, count(*) FILTER (seen < deepest) AS lists_with_gaps,
       CAST(sum(deepest - seen) AS BIGINT) AS missing_positions, sum(deepest - seen) / sum(deepest) AS loss_rate
FROM lists GROUP BY ALL
