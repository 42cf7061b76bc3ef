WITH dated AS (
    SELECT region, @local_day(date) AS day, count_event FROM stored_totals WHERE date IS NOT NULL
), calendar AS (
    SELECT region, first + CAST(unnest(range(last - first + 1)) AS INT), 0
    FROM (SELECT DISTINCT region, min(day) OVER () AS first, max(day) OVER () AS last FROM dated)
), daily AS (
    SELECT region, day, CAST(sum(count_event) AS BIGINT) AS impressions FROM (FROM dated UNION ALL FROM calendar)
    GROUP BY ALL
), judged AS (
    SELECT *, median(CAST(impressions AS DOUBLE)) OVER history AS baseline,
           mad(CAST(impressions AS DOUBLE)) OVER history AS spread
    FROM daily WINDOW history AS (PARTITION BY region ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history = 14
)
SELECT *, CASE WHEN abs(impressions - baseline) <= 4 * greatest(spread, 1) THEN 'normal'
               WHEN impressions > baseline THEN 'high' ELSE 'low' END AS flag
FROM judged
