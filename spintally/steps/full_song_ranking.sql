SELECT track_genre, track_id, track_name, count(*) AS song_plays,
       (row_number() OVER (PARTITION BY track_genre ORDER BY count(*) DESC, track_id))::INT AS rank
FROM valid_plays
GROUP BY track_genre, track_id, track_name
