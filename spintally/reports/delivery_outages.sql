WITH deliveries AS (
    SELECT floor(epoch(arrived_at) / 900)::BIGINT AS slot,
           min(arrived_at) AS began, max(arrived_at) AS ended, count(*) AS n
    FROM streams
    GROUP BY slot
)
SELECT lag(ended) OVER timeline AS silent_from, began AS silent_until,
       slot - lag(slot) OVER timeline - 1 AS missed_deliveries, n / lag(n) OVER timeline AS catch_up_ratio
FROM deliveries
WINDOW timeline AS (ORDER BY slot)
QUALIFY missed_deliveries > 0
