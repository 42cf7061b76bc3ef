WITH events AS (
    SELECT * FROM @with_times(impressions) WHERE track_id <> '' AND instant IS NOT NULL
), touches AS (
    SELECT track_id, second, arg_max(utm_term, record_id) AS keyword FROM events WHERE utm_term <> '' GROUP BY ALL
)
SELECT day, CASE WHEN events.second - touches.second <= 86400 THEN keyword END AS campaign, count(*) AS impressions,
       count(DISTINCT events.track_id) AS tracks
FROM events ASOF LEFT JOIN touches ON events.track_id = touches.track_id AND events.second >= touches.second
GROUP BY ALL
