WITH everything AS (FROM stored_totals UNION ALL BY NAME FROM @first_deliveries()) SELECT * FROM @combined(everything)
