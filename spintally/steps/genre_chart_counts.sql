SELECT track_genre, listen_count AS total_genre_listens FROM genre_totals
