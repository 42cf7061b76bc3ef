WITH counts AS (
    SELECT @local_day(instant) AS event_day,
           CAST(greatest(@local_day(received_at) - @local_day(instant), 0) AS INT) AS days_late, count(*) AS records
    FROM @with_times(impressions) WHERE instant IS NOT NULL GROUP BY ALL
)
SELECT *, sum(records) OVER (PARTITION BY event_day ORDER BY days_late) / sum(records) OVER (PARTITION BY event_day)
    AS complete_share
FROM counts
