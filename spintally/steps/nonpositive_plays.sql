SELECT * EXCLUDE (arrived_at) FROM matched_plays WHERE duration_ms <= 0 OR user_age <= 0
