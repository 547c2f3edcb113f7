WITH RECURSIVE strong AS (
    SELECT track_id AS a, next_track_id AS b
    FROM track_transitions
    QUALIFY transitions >= 3 AND transitions * 4 >= sum(transitions) OVER (PARTITION BY track_id)
), links AS (
    SELECT a, b FROM strong UNION SELECT b, a FROM strong
), reached (track_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = track_id WHERE origin < b
)
SELECT track_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY track_id
