SELECT grain,
       CASE grain WHEN 'day' THEN start_time
                  WHEN 'week' THEN date_trunc('week', start_time)
                  WHEN 'month' THEN date_trunc('month', start_time) END::DATE AS period_start,
       count(*) AS plays, count(DISTINCT listener) AS listeners,
       count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS songs
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM listener_plays)
GROUP BY ALL
