SELECT user_id, track_id, listen_time, track_name, track_genre, duration_ms,
       user_name, user_age, user_country, created_at, arrived_at
FROM distinct_plays JOIN usable_songs USING (track_id) JOIN usable_users USING (user_id)
