WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY track_genre) AS size
    FROM (SELECT DISTINCT track_genre, user_id FROM valid_plays)
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, count(*) AS shared_listeners,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_id) FROM audiences) / (a.size * b.size) AS lift
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.track_genre < b.track_genre
GROUP BY a.track_genre, b.track_genre, a.size, b.size
