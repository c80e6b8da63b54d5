SELECT CASE WHEN valid THEN (floor(artist_latitude / 5) * 5)::INT END AS cell_latitude,
       CASE WHEN valid THEN (floor(artist_longitude / 5) * 5)::INT END AS cell_longitude,
       count(*) AS plays, count(DISTINCT artist_id) AS artists,
       count(DISTINCT listener) AS listeners
FROM (SELECT *, abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS valid FROM facts)
GROUP BY ALL
