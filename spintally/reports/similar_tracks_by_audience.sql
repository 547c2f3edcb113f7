WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS size
    FROM (SELECT DISTINCT track_id, user_id FROM distinct_plays)
    QUALIFY size >= 5
)
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS shared_listeners,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
