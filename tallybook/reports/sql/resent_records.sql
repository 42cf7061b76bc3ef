WITH sets AS (SELECT * EXCLUDE (record_id, received_at), count(*) AS copies FROM impressions GROUP BY ALL)
SELECT day, platform, CAST(sum(copies) AS BIGINT) AS records, count(*) AS distinct_records,
       sum(copies) / count(*) AS inflation, max(copies) AS max_copies
FROM @with_times(sets) GROUP BY ALL
