SELECT DATE '2025-06-25' AS metric_date, * FROM genre_totals
