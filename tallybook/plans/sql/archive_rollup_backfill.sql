SELECT date, track_id, page_id, term AS search_term, block_id, CAST(region AS INT) AS region, platform,
       max(@integer(position)) AS max_position, count(*) AS count_event, count(DISTINCT source_stem) AS source_files
FROM @with_terms(archived_impressions) GROUP BY ALL
