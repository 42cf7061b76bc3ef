WITH spellings AS (
    SELECT search_term AS spelling, term, count(*) AS records FROM @with_terms(impressions) WHERE term <> ''
    GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY term) AS share,
       CAST(row_number() OVER (PARTITION BY term ORDER BY records DESC, spelling) AS INT) AS spelling_rank,
       CASE term WHEN spelling THEN 'canonical' WHEN nfc_normalize(spelling) THEN 'encoding' ELSE 'tone_placement' END
           AS kind
FROM spellings QUALIFY count(*) OVER (PARTITION BY term) > 1
