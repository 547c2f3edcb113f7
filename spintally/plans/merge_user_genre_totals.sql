SELECT track_genre, user_id, count(*) AS plays, sum(duration_ms)::BIGINT AS user_total,
       min(listen_time) AS first_listen, max(listen_time) AS last_listen
FROM valid_plays
GROUP BY ALL
