SELECT level, CASE WHEN songs.year > 0 THEN songs.year // 10 * 10 END AS decade, count(*) AS plays,
       count(DISTINCT song_id) AS songs
FROM facts JOIN song_data AS songs USING (song_id)
GROUP BY ALL
