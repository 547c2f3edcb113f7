SELECT track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::BIGINT AS total_listening_time_ms,
       sum(duration_ms)::DOUBLE / count(DISTINCT user_id) AS avg_listening_time_per_user_ms
FROM valid_plays
GROUP BY track_genre
