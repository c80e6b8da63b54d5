WITH visits AS (
    SELECT DISTINCT listener, start_time::DATE AS visit,
           min(start_time::DATE) OVER (PARTITION BY listener) AS first_visit
    FROM listener_plays
)
SELECT day,
       count(DISTINCT listener) FILTER (visit = day) AS listeners_1d,
       count(DISTINCT listener) FILTER (visit > day - 7) AS listeners_7d,
       count(DISTINCT listener) AS listeners_28d,
       count(DISTINCT listener) FILTER (first_visit = day) AS new_listeners
FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits ON visit BETWEEN day - 27 AND day
GROUP BY day
