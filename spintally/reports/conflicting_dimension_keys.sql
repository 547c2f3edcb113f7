SELECT 'users' AS dimension, user_id::VARCHAR AS key_value, count(*) AS row_count,
       count(DISTINCT (user_name, user_age, user_country, created_at)) AS versions,
       list_filter([
           CASE WHEN count(DISTINCT [user_name]) > 1 THEN 'user_name' END,
           CASE WHEN count(DISTINCT [user_age]) > 1 THEN 'user_age' END,
           CASE WHEN count(DISTINCT [user_country]) > 1 THEN 'user_country' END,
           CASE WHEN count(DISTINCT [created_at]) > 1 THEN 'created_at' END
       ], lambda name: name IS NOT NULL) AS differing_columns,
       (SELECT count(*) FROM distinct_plays AS play WHERE play.user_id = users.user_id) AS plays
FROM users
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING versions > 1
UNION ALL
SELECT 'songs' AS dimension, track_id::VARCHAR AS key_value, count(*) AS row_count,
       count(DISTINCT (track_name, track_genre, duration_ms)) AS versions,
       list_filter([
           CASE WHEN count(DISTINCT [track_name]) > 1 THEN 'track_name' END,
           CASE WHEN count(DISTINCT [track_genre]) > 1 THEN 'track_genre' END,
           CASE WHEN count(DISTINCT [duration_ms]) > 1 THEN 'duration_ms' END
       ], lambda name: name IS NOT NULL) AS differing_columns,
       (SELECT count(*) FROM distinct_plays AS play WHERE play.track_id = songs.track_id) AS plays
FROM songs
WHERE track_id IS NOT NULL
GROUP BY track_id
HAVING versions > 1
