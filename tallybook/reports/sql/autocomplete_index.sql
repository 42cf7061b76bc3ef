WITH terms AS (
    SELECT term, folded, count(DISTINCT nullif(track_id, '')) AS tracks
    FROM @with_terms(impressions) WHERE term <> '' GROUP BY ALL HAVING tracks >= 2
), prefixed AS (
    SELECT left(folded, size) AS prefix, term, tracks FROM terms JOIN range(1, 11) sizes(size) ON size <= length(folded)
)
SELECT prefix,
       CAST(row_number() OVER (PARTITION BY prefix ORDER BY tracks DESC, @alphabetical_key(term)) AS INT)
           AS suggestion_rank,
       term, tracks
FROM prefixed QUALIFY suggestion_rank <= 5
