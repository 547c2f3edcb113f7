SELECT user_id, track_id, listen_time, min(arrived_at) AS arrived_at
FROM streams
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
GROUP BY ALL
