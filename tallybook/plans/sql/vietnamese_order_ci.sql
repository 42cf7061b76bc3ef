SELECT term, records, dense_rank() OVER (ORDER BY @alphabetical_key(lowered)) AS sort_rank
FROM (
    SELECT nfc_normalize(search_term) AS term, lower(term) AS lowered, count(*) AS records
    FROM impressions WHERE term IS NOT NULL GROUP BY 1
)
