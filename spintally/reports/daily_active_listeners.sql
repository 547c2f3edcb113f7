WITH days AS (
    SELECT listen_date, lag(listen_date) OVER history AS previous_day, lag(listen_date, 6) OVER history AS sixth_before
    FROM (SELECT DISTINCT user_id, listen_time::DATE AS listen_date FROM distinct_plays)
    WINDOW history AS (PARTITION BY user_id ORDER BY listen_date)
)
SELECT listen_date, count(*) AS active_listeners,
       count(*) FILTER (previous_day IS NULL) AS new_listeners,
       count(*) FILTER (previous_day = listen_date - 1) AS continuing_listeners,
       count(*) FILTER (previous_day < listen_date - 1) AS returning_listeners,
       count(*) FILTER (sixth_before = listen_date - 6) AS week_streak_listeners
FROM days
GROUP BY listen_date
