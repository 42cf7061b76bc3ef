WITH days AS (SELECT day, CAST(utc_day AS DATE) AS utc FROM @with_times(impressions) WHERE day IS NOT NULL)
SELECT calendar_day, count(*) FILTER (day = calendar_day) AS local_records,
       count(*) FILTER (utc = calendar_day) AS utc_records,
       count(*) FILTER (day = calendar_day AND utc <> day) AS moved_out,
       count(*) FILTER (utc = calendar_day AND utc <> day) AS moved_in
FROM (SELECT day AS calendar_day FROM days UNION SELECT utc FROM days) JOIN days ON calendar_day IN (day, utc)
GROUP BY 1
