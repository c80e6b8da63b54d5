WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY listener) AS size
    FROM (SELECT DISTINCT listener, artist FROM plays
        WHERE listener IS NOT NULL AND artist IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.listener AS user_id_a, b.listener AS user_id_b, count(*) AS shared_artists,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b ON a.artist = b.artist AND a.listener < b.listener
GROUP BY a.listener, b.listener, a.size, b.size
HAVING similarity >= 0.5
