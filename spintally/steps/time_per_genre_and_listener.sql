SELECT track_genre, user_id, count(*) AS plays, sum(duration_ms)::BIGINT AS user_total FROM valid_plays GROUP BY ALL
