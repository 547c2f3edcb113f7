SELECT record.*, header.fields AS names,
       nullif(record.fields[list_position(header.fields, 'user_id')], '') AS user_text,
       nullif(record.fields[list_position(header.fields, 'track_id')], '') AS track_text,
       nullif(record.fields[list_position(header.fields, 'listen_time')], '') AS time_text
FROM csv_lines AS record
LEFT JOIN csv_lines AS header ON header.file_path = record.file_path AND header.line_no = 1
WHERE record.is_record
