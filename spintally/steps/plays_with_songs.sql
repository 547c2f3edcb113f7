SELECT * EXCLUDE (arrived_at) FROM distinct_plays JOIN usable_songs USING (track_id)
