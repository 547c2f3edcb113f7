SELECT * FROM songs
QUALIFY row_number() OVER (
    PARTITION BY track_id
    ORDER BY track_id IS NULL OR track_genre IS NULL OR duration_ms IS NULL, track_name, track_genre, duration_ms
) = 1
