SELECT listen_date, track_genre, sum(duration_ms)::DOUBLE / count(DISTINCT user_id) AS avg_listening_time_per_user_ms,
       avg_listening_time_per_user_ms::VARCHAR::DECIMAL(38, 18) AS served_average
FROM valid_plays
GROUP BY listen_date, track_genre
