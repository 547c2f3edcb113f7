SELECT track_genre, total_listening_time_ms FROM genre_totals
