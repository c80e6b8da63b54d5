SELECT start_time, user_id, level, song_id, artist_id, session_id, item_in_session, location,
       user_agent
FROM (SELECT *, row_number() OVER () AS play FROM plays)
LEFT JOIN (SELECT * FROM song_data WHERE song_id IS NOT NULL)
       ON regexp_replace(trim(lower(artist), ' '), ' +', ' ',
       'g') = regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
      AND regexp_replace(trim(lower(song), ' '), ' +', ' ',
          'g') = regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g')
QUALIFY row_number() OVER (
    PARTITION BY play ORDER BY CASE WHEN isfinite(duration - length)
        THEN abs(duration - length) END, song_id, artist_id) = 1
