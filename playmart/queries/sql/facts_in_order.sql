SELECT row_number() OVER (
           ORDER BY ts NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
           item_in_session NULLS FIRST, song_id NULLS FIRST,
                    artist_id NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                        user_agent NULLS FIRST) - 1 AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM facts
