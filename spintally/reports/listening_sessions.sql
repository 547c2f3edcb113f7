WITH marked AS (
    SELECT *, coalesce(listen_time > lag(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time)
                                     + INTERVAL 30 MINUTE, true) AS opens
    FROM valid_plays
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY listen_time))::INT AS session_no FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, session_no, track_genre) AS genre_plays FROM numbered
)
SELECT user_id, session_no, min(listen_time) AS session_start, max(listen_time) AS session_end, count(*) AS plays,
       sum(duration_ms)::BIGINT AS total_listening_time_ms,
       first(track_genre ORDER BY genre_plays DESC, track_genre) AS main_genre
FROM counted
GROUP BY user_id, session_no
