WITH terms AS (
    SELECT @local_day(date) AS day, region, term, CAST(coalesce(sum(count_event), 0) AS BIGINT) AS impressions,
           count(DISTINCT nullif(track_id, '')) AS tracks, max(max_position) AS max_position
    FROM @with_terms(stored_totals) WHERE date IS NOT NULL AND term <> '' GROUP BY ALL
)
SELECT day, region,
       CAST(row_number() OVER (PARTITION BY day, region ORDER BY impressions DESC, term) AS INT) AS term_rank,
       term, impressions, tracks, max_position
FROM terms QUALIFY term_rank <= 10
