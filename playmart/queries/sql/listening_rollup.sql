SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
       WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
       year, month, day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT listener) AS listeners, count(DISTINCT artist_id) AS artists,
       coalesce(sum(duration) FILTER (duration > 0 AND isfinite(duration)), 0) / 3600 AS hours
FROM (SELECT *, year(start_time)::INT AS year, month(start_time)::INT AS month,
    day(start_time)::INT AS day FROM facts WHERE ts IS NOT NULL)
GROUP BY ROLLUP (year, month, day)
