SELECT * EXCLUDE (arrived_at) FROM matched_plays WHERE duration_ms > 0 AND user_age > 0
