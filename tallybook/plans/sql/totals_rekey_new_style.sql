WITH respelled AS (SELECT * REPLACE (new_term AS search_term) FROM @with_terms(stored_totals))
SELECT * FROM @combined(respelled)
