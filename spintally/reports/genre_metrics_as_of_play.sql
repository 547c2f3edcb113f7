WITH credited AS (
    SELECT *
    FROM distinct_plays JOIN (FROM song_updates UNION ALL BY NAME FROM songs) USING (track_id)
    WHERE track_genre IS NOT NULL AND duration_ms IS NOT NULL AND (delivered_at IS NULL OR delivered_at <= listen_time)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, track_id, listen_time
        ORDER BY delivered_at DESC NULLS LAST, track_name, track_genre, duration_ms
    ) = 1
)
SELECT listen_time::DATE AS listen_date, track_genre,
       count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::BIGINT AS total_listening_time_ms,
       sum(duration_ms)::DOUBLE / count(DISTINCT user_id) AS avg_listening_time_per_user_ms
FROM credited
WHERE duration_ms > 0
GROUP BY ALL
