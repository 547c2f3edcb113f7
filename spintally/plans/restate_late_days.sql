SELECT listen_date AS metric_date, track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::BIGINT AS total_listening_time_ms,
       sum(duration_ms)::DOUBLE / count(DISTINCT user_id) AS avg_listening_time_per_user_ms,
       count(*) FILTER (arrived_at < DATE '2025-06-19') AS previous_listen_count,
       max(max(arrived_at)) OVER (PARTITION BY listen_date) >= DATE '2025-06-19' AS restated
FROM valid_plays
GROUP BY listen_date, track_genre
