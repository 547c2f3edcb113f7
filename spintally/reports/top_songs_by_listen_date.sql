SELECT listen_date, track_genre,
       (row_number() OVER (PARTITION BY listen_date, track_genre ORDER BY count(*) DESC, track_id))::INT AS rank,
       track_id, track_name, count(*) AS song_plays
FROM valid_plays
GROUP BY listen_date, track_genre, track_id, track_name
QUALIFY rank <= 3
