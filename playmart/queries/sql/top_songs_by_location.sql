SELECT location, row_number()
           OVER (PARTITION BY location ORDER BY count(*) DESC, song_id)::INT AS position, song_id,
       count(*) AS plays, sum(count(*)) OVER (PARTITION BY location)::BIGINT AS location_plays
FROM facts WHERE location <> '' AND song_id IS NOT NULL GROUP BY location, song_id
QUALIFY position <= 5
