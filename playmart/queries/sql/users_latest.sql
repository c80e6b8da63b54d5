SELECT user_id, first_name, last_name, gender, level, start_time AS last_play FROM ranked_plays
WHERE recency = 1
