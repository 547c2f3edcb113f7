SELECT genre AS track_genre, attribute, value
FROM (
    SELECT track_genre AS genre, '2025-06-25' AS metric_date,
           COLUMNS(* EXCLUDE (avg_listening_time_per_user_ms))::VARCHAR,
           avg_listening_time_per_user_ms::VARCHAR::DECIMAL(38, 18)::VARCHAR AS avg_listening_time_per_user_ms
    FROM genre_totals
)
UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (genre))))
WHERE value <> ''
