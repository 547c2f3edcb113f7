SELECT time_bucket(INTERVAL 15 MINUTE, listen_time) AS window_start, track_genre, count(*) AS listen_count,
       count(DISTINCT user_id) AS unique_listeners, sum(duration_ms)::BIGINT AS total_listening_time_ms
FROM valid_plays
GROUP BY ALL
