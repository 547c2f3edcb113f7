SELECT user_id, track_id, listen_time, min(arrived_at) AS arrived_at
FROM streams
WHERE user_id IS NULL OR track_id IS NULL OR listen_time IS NULL
GROUP BY ALL
