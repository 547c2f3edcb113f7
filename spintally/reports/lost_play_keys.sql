WITH lost AS (
    SELECT 'users' AS dimension, user_id::VARCHAR AS key_value,
           user_id IN (SELECT user_id FROM users) AS listed, listen_time
    FROM distinct_plays ANTI JOIN usable_users USING (user_id)
    UNION ALL
    SELECT 'songs', track_id, track_id IN (SELECT track_id FROM songs), listen_time
    FROM distinct_plays ANTI JOIN usable_songs USING (track_id)
)
SELECT dimension, key_value, CASE WHEN listed THEN 'quarantined' ELSE 'unknown' END AS reason,
       count(*) AS plays, min(listen_time) AS first_listen, max(listen_time) AS last_listen
FROM lost
GROUP BY ALL
