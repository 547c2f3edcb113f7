SELECT * EXCLUDE (arrived_at) FROM matched_plays
