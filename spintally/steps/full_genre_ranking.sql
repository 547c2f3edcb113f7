SELECT track_genre, listen_count AS total_genre_listens,
       (row_number() OVER (ORDER BY listen_count DESC, track_genre))::INT AS rank
FROM genre_totals
