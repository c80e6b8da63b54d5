SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       year(start_time)::INT AS year, month(start_time)::INT AS month, file_date
FROM facts ANTI JOIN erasure_requests ON listener = erasure_requests.user_id
