SELECT * REPLACE (coalesce(@integer(max_position), 0) AS max_position, coalesce(count_event, 0) AS count_event)
FROM rollup_batches
