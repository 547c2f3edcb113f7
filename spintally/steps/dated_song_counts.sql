SELECT track_genre, track_id, track_name, count(*) AS song_plays, DATE '2025-06-25' AS metric_date
FROM valid_plays
GROUP BY track_genre, track_id, track_name
