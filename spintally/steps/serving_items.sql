SELECT '2025-06-25' AS metric_date,
       * REPLACE (avg_listening_time_per_user_ms::VARCHAR::DECIMAL(38, 18) AS avg_listening_time_per_user_ms),
       CASE WHEN track_genre = '' THEN 'no genre' END AS problem
FROM genre_totals
