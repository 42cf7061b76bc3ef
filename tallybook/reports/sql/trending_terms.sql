WITH weekly AS (
    SELECT @local_week(date) AS week, search_term, count(DISTINCT track_id) AS tracks
    FROM stored_totals WHERE date IS NOT NULL AND track_id <> '' AND search_term <> '' GROUP BY ALL
), compared AS (
    SELECT now.*, coalesce(earlier.tracks, 0) AS previous_tracks, (now.tracks + 5) / (previous_tracks + 5) AS growth
    FROM weekly AS now
    LEFT JOIN weekly AS earlier ON earlier.search_term = now.search_term AND earlier.week = now.week - 7
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY growth DESC, search_term) AS INT) AS trend_rank,
       search_term, tracks, previous_tracks, growth
FROM compared WHERE tracks > previous_tracks AND week > (SELECT min(week) FROM weekly) QUALIFY trend_rank <= 20
