SELECT *,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
       ) AS fields,
       coalesce(line_no > 1 AND line_text <> '', false) AS is_record,
       regexp_full_match(file_path, 'raw/streams/year=\d{4}/month=\d\d/day=\d\d/stream_data_[^/]*\.csv') AS is_landed,
       try_cast(right(split_part(file_path, '/', 3), 4) AS INT) AS year,
       try_cast(right(split_part(file_path, '/', 4), 2) AS INT) AS month,
       try_cast(right(split_part(file_path, '/', 5), 2) AS INT) AS day,
       split_part(file_path, '/', -1) AS file_name
FROM (
    SELECT * REPLACE (regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '')
                      AS line_text)
    FROM stream_lines
)
