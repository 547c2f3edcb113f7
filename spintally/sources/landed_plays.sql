SELECT CASE WHEN regexp_full_match(user_text, '[+-]?\d+') THEN try_cast(user_text AS BIGINT) END AS user_id,
       track_text AS track_id,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS listen_time,
       year, month, day, file_name
FROM csv_records
WHERE is_landed AND list_has_all(names, ['user_id', 'track_id', 'listen_time'])
