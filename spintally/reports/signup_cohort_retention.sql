WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(created_at))::DATE AS cohort_week FROM users GROUP BY user_id)
    WHERE user_id IS NOT NULL AND cohort_week IS NOT NULL
)
SELECT cohort_week, ((date_trunc('week', listen_time)::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_listeners, active_listeners / cohort_size AS retention
FROM distinct_plays JOIN cohorts USING (user_id)
WHERE week_no >= 0
GROUP BY cohort_week, week_no, cohort_size
