SELECT '2025-06-25' AS metric_date,
       * REPLACE (avg_listening_time_per_user_ms::VARCHAR::DECIMAL(38, 18) AS avg_listening_time_per_user_ms)
FROM genre_totals
WHERE track_genre <> ''
