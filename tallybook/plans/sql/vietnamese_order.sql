SELECT *, row_number() OVER (ORDER BY @alphabetical_key(term)) AS sort_rank
FROM (SELECT nfc_normalize(search_term) AS term, count(*) AS records FROM impressions WHERE term IS NOT NULL GROUP BY 1)
