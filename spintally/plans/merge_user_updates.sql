WITH winners AS (
    SELECT * FROM user_updates
    WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND user_age IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY delivered_at DESC, user_name, user_age, user_country, created_at
    ) = 1
)
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM usable_users) THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM usable_users ANTI JOIN winners USING (user_id)
