WITH corrected_users AS (
    SELECT * FROM (FROM user_updates UNION ALL BY NAME FROM usable_users)
    WHERE user_name IS NOT NULL AND user_age IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY delivered_at DESC NULLS LAST, user_name, user_age, user_country, created_at
    ) = 1
), corrected_songs AS (
    SELECT * FROM (FROM song_updates UNION ALL BY NAME FROM usable_songs)
    WHERE track_genre IS NOT NULL AND duration_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY track_id ORDER BY delivered_at DESC NULLS LAST, track_name, track_genre, duration_ms
    ) = 1
), valid_now AS (
    SELECT user_id, track_id, listen_time, track_genre, duration_ms
    FROM distinct_plays JOIN corrected_songs USING (track_id) JOIN corrected_users USING (user_id)
    WHERE duration_ms > 0 AND user_age > 0
)
SELECT user_id, track_id, listen_time,
       CASE WHEN earlier.track_genre IS NULL THEN 'recovered'
            WHEN later.track_genre IS NULL THEN 'withdrawn'
            ELSE 'restated' END AS change_kind,
       earlier.track_genre AS old_genre, later.track_genre AS new_genre,
       earlier.duration_ms AS old_duration_ms, later.duration_ms AS new_duration_ms
FROM valid_plays AS earlier FULL JOIN valid_now AS later USING (user_id, track_id, listen_time)
WHERE old_genre IS DISTINCT FROM new_genre OR old_duration_ms IS DISTINCT FROM new_duration_ms
