SELECT * FROM @combined(stored_totals)
