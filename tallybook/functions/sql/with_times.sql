-- The rows of a table with the instant and the days that their fluentd_time names.
WITH parts AS (
    SELECT fluentd_time, regexp_extract(
        fluentd_time, '^(\d{4}-\d\d?-\d\d?) ([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d) (?:Z|([+-])(\d\d):?([0-5]\d))$',
        ['day', 'hour', 'minute', 'second', 'sign', 'offset_hours', 'offset_minutes']) AS p
    FROM (SELECT DISTINCT fluentd_time FROM $1)
), numbers AS (
    SELECT fluentd_time, TRY_CAST(p.day AS DATE) AS day,
           3600 * TRY_CAST(p.hour AS INT) + 60 * TRY_CAST(p.minute AS INT) + TRY_CAST(p.second AS INT) AS clock,
           coalesce(60 * TRY_CAST(p.offset_hours AS INT) + TRY_CAST(p.offset_minutes AS INT), 0) AS minutes,
           CASE WHEN p.sign = '-' THEN -60 ELSE 60 END * minutes AS shift
    FROM parts
), valid AS (
    SELECT fluentd_time, day,
           CAST(epoch(day) AS BIGINT) - shift + clock AS second,
           to_timestamp(second) AS instant,
           to_timestamp(second - clock) AS date,
           printf('%sT00:00:00%s%02d:%02d', CAST(day AS VARCHAR), if(shift < 0, '-', '+'), minutes // 60, minutes % 60)
               AS date_iso,
           CAST(CAST(timezone('UTC', instant) AS DATE) AS TIMESTAMP) AS utc_day
    FROM numbers WHERE year(day) >= 1 AND minutes <= 18 * 60
)
SELECT * FROM $1 LEFT JOIN valid USING (fluentd_time)
