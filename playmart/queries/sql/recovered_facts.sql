SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM unmatched
JOIN (SELECT DISTINCT artist_name, title, song_id, artist_id FROM song_updates)
    ON artist = artist_name AND song = title
