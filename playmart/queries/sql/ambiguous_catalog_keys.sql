SELECT artist_name, title, records, song_ids, artist_ids, count(page) AS plays,
       count(page) * (records - 1) AS surplus_facts
FROM (
    SELECT artist_name, title, count(*) AS records, count(DISTINCT song_id) AS song_ids,
           count(DISTINCT artist_id) AS artist_ids
    FROM song_data WHERE artist_name IS NOT NULL AND title IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
LEFT JOIN plays ON artist = artist_name AND song = title
GROUP BY artist_name, title, records, song_ids, artist_ids
