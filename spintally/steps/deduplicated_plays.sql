SELECT user_id, track_id, listen_time, min(arrived_at) AS arrived_at
FROM streams
GROUP BY ALL
