SELECT * FROM kept_songs WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND duration_ms IS NOT NULL
