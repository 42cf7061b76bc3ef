SELECT * EXCLUDE (attempt) REPLACE (@integer(max_position) AS max_position) FROM rollup_batches
QUALIFY attempt = min(attempt) OVER (PARTITION BY batch_id)
