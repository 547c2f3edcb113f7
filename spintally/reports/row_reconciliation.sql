WITH classed AS (
    SELECT arrived_at::DATE AS arrival_date,
           CASE WHEN row_number() OVER (PARTITION BY user_id, track_id, listen_time ORDER BY arrived_at) > 1
                THEN 'duplicate'
                WHEN user_id IS NULL OR track_id IS NULL OR listen_time IS NULL THEN 'null'
                WHEN user_age IS NULL OR duration_ms IS NULL THEN 'lost'
                WHEN user_age <= 0 OR duration_ms <= 0 THEN 'joined'
                ELSE 'valid' END AS class
    FROM streams LEFT JOIN usable_songs USING (track_id) LEFT JOIN usable_users USING (user_id)
)
SELECT arrival_date, count(*) AS raw_rows,
       count(*) FILTER (class = 'duplicate') AS duplicates,
       count(*) FILTER (class = 'null') AS null_rejects,
       count(*) FILTER (class = 'lost') AS lost_plays,
       count(*) FILTER (class = 'joined') AS joined_rejects,
       count(*) FILTER (class = 'valid') AS validated
FROM classed
GROUP BY arrival_date
