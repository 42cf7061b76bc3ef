SELECT page_id, block_id, platform, depth, count(*) AS lists, count(*) FILTER (max_position >= depth) AS reached,
       reached / lists AS share
FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS depth FROM @combined(stored_totals) WHERE max_position >= 1)
GROUP BY 1, 2, 3, 4
