WITH headers AS (
    SELECT file_path, fields AS names, ['listen_time', 'track_id', 'user_id'] AS required,
           list_filter(required, lambda name: NOT list_contains(fields, name)) AS missing,
           list_sort(list_distinct(list_filter(fields, lambda name: name <> '' AND NOT list_contains(required, name))))
               AS extra
    FROM csv_lines
    WHERE line_no = 1 AND line_text <> '' AND file_name GLOB 'stream_data_*.csv'
)
SELECT file_path,
       CASE WHEN NOT file_name GLOB 'stream_data_*.csv' THEN 'ignored'
            WHEN missing IS NULL THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS verdict,
       coalesce(missing, []) AS missing_columns, coalesce(extra, []) AS extra_columns,
       count(*) FILTER (is_record) AS record_count,
       count(*) FILTER (is_record AND len(fields) <> len(names)) AS ragged_records
FROM csv_lines LEFT JOIN headers USING (file_path)
GROUP BY file_path, file_name, missing, extra
