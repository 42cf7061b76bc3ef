WITH active AS (
    SELECT DISTINCT track_id, @local_week(date) AS week FROM stored_totals WHERE date IS NOT NULL AND track_id <> ''
), cohorts AS (
    SELECT track_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size FROM active
    GROUP BY 1
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(*) AS active_tracks, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (track_id) GROUP BY 1, 2, 4
