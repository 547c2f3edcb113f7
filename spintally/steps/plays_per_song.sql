SELECT track_genre, track_id, track_name, count(*) AS song_plays FROM valid_plays GROUP BY ALL
