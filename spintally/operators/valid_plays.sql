SELECT *, listen_time::DATE AS listen_date FROM matched_plays WHERE duration_ms > 0 AND user_age > 0
