SELECT * FROM kept_users WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND user_age IS NOT NULL
