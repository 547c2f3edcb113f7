SELECT track_genre, listen_count FROM genre_totals
