WITH marked AS (
    SELECT *, coalesce(listen_time > lag(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time)
                                     + INTERVAL 30 MINUTE, true) AS opens
    FROM distinct_plays
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY listen_time))::INT AS session_no FROM marked
)
SELECT user_id, min(listen_time) AS session_start, max(listen_time) AS session_end, count(*) AS plays
FROM numbered
GROUP BY user_id, session_no
