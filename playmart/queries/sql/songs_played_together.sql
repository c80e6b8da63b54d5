WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT listener, session_id, song_id FROM facts
        WHERE listener IS NOT NULL AND session_id IS NOT NULL AND song_id IS NOT NULL)
)
SELECT a.song_id AS song_id_a, b.song_id AS song_id_b, count(*) AS sessions,
       a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT (listener, session_id))
       FROM held) / (a.sessions * b.sessions) AS lift
FROM held AS a JOIN held AS b ON a.listener = b.listener AND a.session_id = b.session_id
    AND a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
HAVING count(*) >= 5
