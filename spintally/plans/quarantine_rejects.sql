SELECT *, DATE '2025-06-25' AS processed_date
FROM (
    SELECT 'joined' AS reject_set, * EXCLUDE (arrived_at) FROM matched_plays WHERE duration_ms <= 0 OR user_age <= 0
    UNION ALL BY NAME
    SELECT 'users' AS reject_set, * FROM (FROM kept_users EXCEPT FROM usable_users)
    UNION ALL BY NAME
    SELECT 'songs' AS reject_set, * FROM (FROM kept_songs EXCEPT FROM usable_songs)
    UNION ALL BY NAME
    SELECT DISTINCT 'streams' AS reject_set, user_id, track_id, listen_time
    FROM streams
    WHERE user_id IS NULL OR track_id IS NULL OR listen_time IS NULL
)
