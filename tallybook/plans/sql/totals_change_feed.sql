WITH everything AS (
    SELECT *, struct_pack(date, track_id, page_id, search_term, block_id, region, platform) AS key
    FROM (FROM stored_totals UNION ALL BY NAME FROM @first_deliveries())
), changes AS (
    SELECT step.batch_id, step.key,
           count(*) FILTER (part.batch_id IS DISTINCT FROM step.batch_id) AS earlier_rows,
           max(max_position) FILTER (part.batch_id IS DISTINCT FROM step.batch_id) AS old_max_position,
           CAST(sum(count_event) FILTER (part.batch_id IS DISTINCT FROM step.batch_id) AS BIGINT) AS old_count_event,
           max(max_position) AS new_max_position, CAST(sum(count_event) AS BIGINT) AS new_count_event
    FROM (SELECT DISTINCT batch_id, key FROM everything WHERE batch_id IS NOT NULL) AS step
    JOIN everything AS part
      ON part.key IS NOT DISTINCT FROM step.key AND coalesce(part.batch_id <= step.batch_id, true)
    GROUP BY ALL
)
SELECT batch_id, key.*, if(earlier_rows = 0, 'insert', 'update') AS change,
       old_max_position, old_count_event, new_max_position, new_count_event
FROM changes
