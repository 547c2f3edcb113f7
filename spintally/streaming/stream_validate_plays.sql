SELECT * EXCLUDE (arrived_at, listen_date) FROM valid_plays
