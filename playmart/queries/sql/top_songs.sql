SELECT row_number() OVER (ORDER BY count(*) DESC, song_id)::INT AS position, song_id,
       first(title ORDER BY title, artist_name) AS title,
       first(artist_name ORDER BY title, artist_name) AS artist_name,
       count(*) AS plays, count(DISTINCT listener) AS listeners
FROM facts WHERE song_id IS NOT NULL GROUP BY song_id
QUALIFY position <= 100
