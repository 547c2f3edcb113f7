SELECT grouping(track_genre, user_country, age_band)::INT AS rolled_up, track_genre, user_country, age_band,
       count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::BIGINT AS total_listening_time_ms,
       sum(duration_ms)::DOUBLE / count(DISTINCT user_id) AS avg_listening_time_per_user_ms
FROM (SELECT *, (user_age // 10 * 10)::INT AS age_band FROM valid_plays)
GROUP BY CUBE (track_genre, user_country, age_band)
HAVING count(*) > 0
