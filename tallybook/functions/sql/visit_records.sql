-- The records with a track and a time, each with the number of its visit within the track.
WITH paused AS (
    SELECT *, second - lag(second) OVER (PARTITION BY track_id ORDER BY second, record_id) AS pause
    FROM @records() WHERE track_id <> '' AND instant IS NOT NULL
)
SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY track_id ORDER BY second, record_id) AS visit FROM paused
