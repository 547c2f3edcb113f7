SELECT track_genre, avg_listening_time_per_user_ms FROM genre_totals
