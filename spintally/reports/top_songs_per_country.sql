SELECT user_country,
       (row_number() OVER (PARTITION BY user_country ORDER BY count(DISTINCT user_id) DESC, track_id))::INT AS rank,
       track_id, track_name, count(DISTINCT user_id) AS unique_listeners, count(*) AS song_plays
FROM valid_plays
GROUP BY user_country, track_id, track_name
QUALIFY rank <= 10
