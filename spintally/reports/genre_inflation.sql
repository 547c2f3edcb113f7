WITH repeats AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, listen_date, track_id) AS track_plays FROM valid_plays
), flagged AS (
    SELECT *, sum(duration_ms) OVER that_day > 86400000 OR max(track_plays) OVER that_day >= 50 AS suspect
    FROM repeats
    WINDOW that_day AS (PARTITION BY user_id, listen_date)
)
SELECT track_genre, count(*) AS listen_count, count(*) FILTER (suspect) AS suspect_plays,
       sum(if(suspect, duration_ms, 0)) / sum(duration_ms) AS suspect_time_share,
       (row_number() OVER (ORDER BY count(*) DESC, track_genre))::INT AS rank,
       (row_number() OVER (ORDER BY count(*) FILTER (NOT suspect) DESC, track_genre))::INT AS clean_rank
FROM flagged
GROUP BY track_genre
