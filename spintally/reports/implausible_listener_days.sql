SELECT user_id, listen_date, sum(n)::BIGINT AS plays, sum(heard)::BIGINT AS total_listening_time_ms,
       first(track_id ORDER BY n DESC, track_id) AS top_track_id, max(n) AS top_track_plays,
       sum(heard) > 86400000 AS over_full_day, max(n) >= 50 AS looping
FROM (SELECT user_id, listen_date, track_id, count(*) AS n, sum(duration_ms) AS heard FROM valid_plays GROUP BY ALL)
GROUP BY user_id, listen_date
HAVING over_full_day OR looping
