SELECT metric_date, track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::BIGINT AS total_listening_time_ms,
       sum(duration_ms)::DOUBLE / count(DISTINCT user_id) AS avg_listening_time_per_user_ms
FROM (SELECT DISTINCT user_id, track_id, listen_time, arrived_at::DATE AS metric_date FROM streams)
JOIN usable_songs USING (track_id)
JOIN usable_users USING (user_id)
WHERE listen_time IS NOT NULL AND duration_ms > 0 AND user_age > 0
GROUP BY ALL
