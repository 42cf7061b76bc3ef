WITH rates AS (
    SELECT track_id, instant,
           count(*) OVER (PARTITION BY track_id ORDER BY second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS rate
    FROM @with_times(impressions) WHERE track_id <> '' AND instant IS NOT NULL
)
SELECT track_id, count(*) AS records, max(rate) AS peak_records,
       first(instant ORDER BY rate DESC, instant) AS peak_start,
       max(rate) > 120 AS suspect
FROM rates GROUP BY 1
