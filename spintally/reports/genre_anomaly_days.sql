WITH daily AS (
    SELECT track_genre, listen_date AS day, count(*) AS plays FROM valid_plays GROUP BY ALL
), scored AS (
    SELECT DISTINCT track_genre, day + unnest(range(1, 15))::INT AS listen_date FROM daily
), spans AS (
    SELECT *, listen_date - unnest(range(0, 15))::INT AS day FROM scored WHERE listen_date <= DATE '2025-06-25'
)
SELECT track_genre, listen_date,
       max(coalesce(plays, 0)) FILTER (day = listen_date) AS listen_count,
       avg(coalesce(plays, 0)) FILTER (day < listen_date) AS baseline_mean,
       stddev_pop(coalesce(plays, 0)) FILTER (day < listen_date) AS baseline_sd,
       (listen_count - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM spans LEFT JOIN daily USING (track_genre, day)
GROUP BY track_genre, listen_date
