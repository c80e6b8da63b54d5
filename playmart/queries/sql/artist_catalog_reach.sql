SELECT artist_id, songs, count(DISTINCT song_id) AS played_songs,
       songs - count(DISTINCT song_id) AS unplayed_songs,
       count(page) AS plays, count(DISTINCT listener) AS listeners, min(start_time) AS first_play,
       max(start_time) AS last_play
FROM (SELECT artist_id, count(DISTINCT song_id) AS songs FROM song_data WHERE artist_id IS NOT NULL
    GROUP BY ALL)
LEFT JOIN facts USING (artist_id)
GROUP BY artist_id, songs
