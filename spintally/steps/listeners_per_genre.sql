SELECT track_genre, unique_listeners FROM genre_totals
