SELECT start_time, user_id, song_id FROM facts WHERE ts IS NOT NULL
ORDER BY start_time, user_id NULLS FIRST, song_id NULLS FIRST
LIMIT 20
