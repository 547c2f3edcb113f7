WITH delays AS (
    SELECT listen_time::DATE AS listen_date, min(arrived_at)::DATE > listen_time::DATE AS late,
           count(DISTINCT arrived_at) > 1 AS resent,
           epoch_us(min(arrived_at)) - epoch_us(listen_time) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INT AS delay
    FROM streams
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
    GROUP BY user_id, track_id, listen_time
)
SELECT listen_date, count(*) AS plays, count(*) FILTER (late) AS late_plays,
       count(*) FILTER (delay < 0) AS early_plays, count(*) FILTER (resent) AS resent_plays,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_s,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_s,
       max(delay) AS max_delay_s
FROM delays
GROUP BY listen_date
