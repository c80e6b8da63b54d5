WITH spans AS (
    SELECT ts, start_time, ts + floor(length) * 1000 AS ends FROM plays
    WHERE ts IS NOT NULL AND isfinite(length) AND length >= 1
), playing AS (
    SELECT start_time, sum(change) OVER (ORDER BY moment)::BIGINT AS songs
    FROM (SELECT ts AS moment, start_time, 1 AS change FROM spans UNION ALL SELECT ends, NULL, -1
        FROM spans)
)
SELECT start_time::DATE AS day, count(*) AS plays, max(songs) AS peak,
       first(start_time ORDER BY songs DESC, start_time) AS peak_at
FROM playing WHERE start_time IS NOT NULL GROUP BY ALL
