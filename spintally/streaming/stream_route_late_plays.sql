SELECT CASE WHEN user_id IS NULL OR track_id IS NULL OR listen_time IS NULL THEN 'incomplete'
            WHEN listen_time > arrived_at THEN 'future'
            WHEN arrived_at > listen_time + INTERVAL 24 HOUR THEN 'late'
            ELSE 'live' END AS route, *
FROM streams
QUALIFY route <> 'live'
     OR row_number() OVER (PARTITION BY route, user_id, track_id, listen_time ORDER BY arrived_at) = 1
