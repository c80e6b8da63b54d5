SELECT artist, song, row_number()
           OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist,
           next_song)::INT AS position,
       next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM session_steps WHERE next_ts IS NOT NULL GROUP BY artist, song, next_artist, next_song
QUALIFY position <= 3
