SELECT artist_id, year(start_time)::INT AS year, month(start_time)::INT AS month,
       count(*) AS plays, count(DISTINCT listener) AS listeners
FROM facts WHERE listener IS NOT NULL AND ts IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
