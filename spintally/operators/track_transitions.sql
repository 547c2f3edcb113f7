SELECT track_id, next_track_id, count(*) AS transitions
FROM (
    SELECT *, lead(track_id) OVER history AS next_track_id, lead(listen_time) OVER history AS next_time
    FROM distinct_plays
    WINDOW history AS (PARTITION BY user_id ORDER BY listen_time, track_id)
)
WHERE next_track_id <> track_id AND next_time <= listen_time + INTERVAL 30 MINUTE
GROUP BY ALL
