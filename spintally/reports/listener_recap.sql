WITH totals AS (
    SELECT user_id, count(*) AS plays, sum(duration_ms)::BIGINT AS total_listening_time_ms,
           count(DISTINCT listen_date)::INT AS active_days
    FROM valid_plays
    GROUP BY user_id
), runs AS (
    SELECT DISTINCT user_id, listen_date,
           listen_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY listen_date))::INT AS run
    FROM valid_plays
), streaks AS (
    SELECT user_id, max(days)::INT AS longest_streak_days
    FROM (SELECT user_id, run, count(*) AS days FROM runs GROUP BY ALL)
    GROUP BY user_id
), genres AS (
    SELECT user_id, first(track_genre ORDER BY n DESC, track_genre) AS top_genre
    FROM (SELECT user_id, track_genre, count(*) AS n FROM valid_plays GROUP BY ALL)
    GROUP BY user_id
), tracks AS (
    SELECT user_id, list(track_id ORDER BY n DESC, track_id)[:3] AS top_tracks
    FROM (SELECT user_id, track_id, count(*) AS n FROM valid_plays GROUP BY ALL)
    GROUP BY user_id
)
SELECT *, rank() OVER (ORDER BY total_listening_time_ms DESC) AS time_rank
FROM totals JOIN streaks USING (user_id) JOIN genres USING (user_id) JOIN tracks USING (user_id)
