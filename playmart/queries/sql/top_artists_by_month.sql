SELECT year, month, row_number()
           OVER (PARTITION BY year, month ORDER BY listeners DESC, plays DESC,
           artist_id)::INT AS position,
       artist_id, listeners, plays, plays / sum(plays) OVER (PARTITION BY year, month) AS play_share
FROM (
    SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, artist_id,
           count(DISTINCT listener) AS listeners, count(*) AS plays
    FROM facts WHERE ts IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
