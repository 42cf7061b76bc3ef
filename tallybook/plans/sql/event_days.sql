SELECT record_id, instant, day, date, coalesce(date_iso, CASE WHEN fluentd_time <> '' THEN '' END) AS date_iso, utc_day
FROM @with_times(impressions)
