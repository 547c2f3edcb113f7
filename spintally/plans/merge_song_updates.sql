WITH winners AS (
    SELECT * FROM song_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND duration_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY track_id ORDER BY delivered_at DESC, track_name, track_genre, duration_ms
    ) = 1
)
SELECT *, CASE WHEN track_id IN (SELECT track_id FROM usable_songs) THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM usable_songs ANTI JOIN winners USING (track_id)
