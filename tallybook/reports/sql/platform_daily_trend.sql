WITH dated AS (
    SELECT platform, @local_day(date) AS day, count_event FROM stored_totals WHERE date IS NOT NULL
), calendar AS (
    SELECT platform, min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INT), 0 FROM dated GROUP BY platform
), daily AS (
    SELECT platform, day, CAST(sum(count_event) AS BIGINT) AS impressions FROM (FROM dated UNION ALL FROM calendar)
    GROUP BY ALL
)
SELECT *, CASE WHEN row_number() OVER series >= 7 THEN avg(impressions) OVER (series ROWS 6 PRECEDING) END AS mean_7d,
       impressions / nullif(lag(impressions, 7) OVER series, 0) AS week_ratio
FROM daily WINDOW series AS (PARTITION BY platform ORDER BY day)
