WITH dishes AS (
    SELECT term, parent_dish_id, count(*) AS impressions, min(place) FILTER (place >= 1) AS best_position,
           avg(place) FILTER (place >= 1) AS mean_position
    FROM (SELECT *, @integer(position) AS place FROM @with_terms(impressions))
    WHERE term <> '' AND parent_dish_id IS NOT NULL GROUP BY ALL
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY impressions DESC, parent_dish_id) AS INT) AS dish_rank,
       parent_dish_id, impressions, impressions / sum(impressions) OVER (PARTITION BY term) AS share,
       best_position, mean_position
FROM dishes QUALIFY dish_rank <= 10
