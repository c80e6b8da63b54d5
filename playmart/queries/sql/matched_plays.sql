SELECT artist, song, user_id, session_id, item_in_session, ts, song_id, artist_id FROM facts
