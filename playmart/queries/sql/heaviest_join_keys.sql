WITH numbered AS (
    SELECT row_number() OVER () AS fact, user_id, song_id, artist_id FROM facts
), joined AS (
    SELECT 'songs' AS dimension, song_id AS key, fact FROM numbered JOIN song_data USING (song_id)
    UNION ALL SELECT 'users', user_id, fact FROM numbered JOIN users USING (user_id)
    UNION ALL SELECT 'artists', artist_id, fact FROM numbered JOIN song_data USING (artist_id)
)
SELECT dimension, key, count(DISTINCT fact) AS facts,
       count(*) // count(DISTINCT fact) AS dimension_rows, count(*) AS joined_rows,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, key)::INT AS position
FROM joined GROUP BY dimension, key
QUALIFY position <= 10
