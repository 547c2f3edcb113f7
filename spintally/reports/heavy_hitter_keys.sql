SELECT key_column, key_value, count(*) AS approx_rows
FROM (SELECT user_id::VARCHAR AS user_id, track_id FROM streams)
UNPIVOT (key_value FOR key_column IN (user_id, track_id))
GROUP BY key_column, key_value
QUALIFY count(*) * 500 >= sum(count(*)) OVER (PARTITION BY key_column)
