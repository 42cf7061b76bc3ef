WITH searches AS (
    SELECT DISTINCT track_id, lower(term) AS text, regexp_extract_all(text, '[^[:space:]]+') AS pieces
    FROM @with_terms(impressions) WHERE track_id <> '' AND term <> ''
), pairs AS (
    SELECT *, count(*) AS occurrences
    FROM (SELECT unnest(pieces[:-2]) AS first_syllable, unnest(pieces[2:]) AS second_syllable FROM searches)
    GROUP BY ALL
)
SELECT *, log2(occurrences * sum(occurrences) OVER () / sum(occurrences) OVER (PARTITION BY first_syllable)
               / sum(occurrences) OVER (PARTITION BY second_syllable)) AS pmi
FROM pairs QUALIFY occurrences >= 5
