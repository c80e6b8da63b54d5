WITH steps AS (
    SELECT *, row_number() OVER in_order AS step, level IS DISTINCT
    FROM lag(level) OVER in_order AS changes
    FROM listener_plays WHERE level IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, session_id NULLS FIRST,
        item_in_session NULLS FIRST, level)
)
SELECT user_id, version, level, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
       count(*) AS plays
FROM (SELECT *, sum(changes::INT) OVER (PARTITION BY user_id ORDER BY step)::INT AS version
    FROM steps)
GROUP BY user_id, version, level
