WITH weekly AS (
    SELECT track_id, date_trunc('week', listen_time)::DATE AS week_start, count(DISTINCT user_id) AS listeners
    FROM distinct_plays
    GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.listeners, 0) AS previous_listeners, this.listeners - previous_listeners AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS earlier ON earlier.track_id = this.track_id AND earlier.week_start = this.week_start - 7
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, track_id))::INT AS rank,
       track_id, listeners, previous_listeners, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 20
