WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY track_id, page_id, block_id, search_term, floor(second / 60))
        AS showing,
           parent_dish_id AS dish
    FROM @with_times(impressions) WHERE instant IS NOT NULL AND track_id <> '' AND parent_dish_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY dish) AS size FROM members
), pairs AS (
    SELECT one.dish AS parent_dish_id, other.dish AS other_dish_id, one.size + other.size AS sizes, count(*) AS showings
    FROM sized AS one JOIN sized AS other ON one.showing = other.showing AND one.dish <> other.dish GROUP BY ALL
)
SELECT parent_dish_id,
       CAST(row_number() OVER (PARTITION BY parent_dish_id ORDER BY showings DESC, other_dish_id) AS INT)
           AS partner_rank,
       other_dish_id, showings, showings / (sizes - showings) AS jaccard
FROM pairs WHERE showings >= 2 QUALIFY partner_rank <= 5
