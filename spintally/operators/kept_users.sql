SELECT * FROM users
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY user_id IS NULL OR user_name IS NULL OR user_age IS NULL, user_name, user_age, user_country, created_at
) = 1
