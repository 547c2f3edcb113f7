WITH heard AS (
    SELECT *, lead(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time, track_id) AS next_time,
           least(duration_ms, (epoch_us(next_time) - epoch_us(listen_time)) // 1000) AS heard_ms
    FROM valid_plays
)
SELECT listen_date, track_genre, count(*) AS listen_count, sum(duration_ms)::BIGINT AS total_listening_time_ms,
       sum(heard_ms)::BIGINT AS heard_time_ms,
       count(*) FILTER (heard_ms < 30000 AND heard_ms < duration_ms) AS skips,
       skips / listen_count AS skip_rate
FROM heard
GROUP BY listen_date, track_genre
