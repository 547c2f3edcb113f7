SELECT * FROM genre_totals
