SELECT date, shop_id, count(*) AS impressions, count(*) FILTER (sponsored) AS sponsored_impressions,
       sum(CASE WHEN place >= 1 THEN 1 / log2(1.0 + place) ELSE 0 END) AS exposure,
       avg(distance_km) AS mean_distance_km, list_sort(list_distinct(flatten(list(tags)))) AS tags
FROM (SELECT *, @integer(position) AS place FROM archived_impressions) WHERE shop_id IS NOT NULL GROUP BY ALL
