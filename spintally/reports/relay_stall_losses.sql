WITH delivered AS (
    SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS slot, true AS worked FROM relay_streams
), heard AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, listen_time) AS slot, count(DISTINCT (user_id, track_id, listen_time)) AS n
    FROM relay_streams
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL
    GROUP BY slot
), calendar AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM delivered
), timeline AS (
    SELECT slot, coalesce(n, 0) AS plays, worked,
           max(slot) FILTER (worked) OVER (ORDER BY slot) AS last_delivery,
           avg(plays) FILTER (worked) OVER (PARTITION BY slot::TIME) AS usual
    FROM calendar LEFT JOIN heard USING (slot) LEFT JOIN delivered USING (slot)
)
SELECT min(slot) AS stalled_from, max(slot) + INTERVAL 15 MINUTE AS stalled_until, count(*) AS missed_deliveries,
       sum(plays)::BIGINT AS received_plays, sum(usual) AS usual_plays,
       received_plays / nullif(usual_plays, 0) AS received_share
FROM timeline
WHERE worked IS NULL
GROUP BY last_delivery
