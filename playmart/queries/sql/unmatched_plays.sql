SELECT user_id, session_id, item_in_session, ts, artist, song,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'missing_text'
            WHEN artist IN (SELECT artist_name FROM song_data) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason
FROM unmatched
