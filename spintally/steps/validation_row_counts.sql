SELECT 'validated' AS table_name, count(*) AS row_count FROM valid_plays
UNION ALL
SELECT 'users', count(*) FROM (FROM kept_users EXCEPT FROM usable_users)
UNION ALL
SELECT 'songs', count(*) FROM (FROM kept_songs EXCEPT FROM usable_songs)
UNION ALL
SELECT 'streams', count(DISTINCT (user_id, track_id, listen_time))
FROM streams
WHERE user_id IS NULL OR track_id IS NULL OR listen_time IS NULL
UNION ALL
SELECT 'joined', count(*) FROM matched_plays WHERE duration_ms <= 0 OR user_age <= 0
