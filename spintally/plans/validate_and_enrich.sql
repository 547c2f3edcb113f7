SELECT * EXCLUDE (listen_date), DATE '2025-06-25' AS processed_date FROM valid_plays
