WITH terms AS (
    SELECT folded, accented, term, count(*) AS uses FROM @with_terms(impressions) WHERE folded <> '' GROUP BY ALL
)
SELECT folded, CAST(sum(uses) AS BIGINT) AS records, CAST(sum(if(accented, 0, uses)) AS BIGINT) AS bare_records,
       first(term ORDER BY uses DESC, term) FILTER (accented) AS best_term, max(if(accented, uses, 0)) AS best_records
FROM terms GROUP BY 1
