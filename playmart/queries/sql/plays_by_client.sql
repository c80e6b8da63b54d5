SELECT split_part(user_agent, '/', 1) AS client,
       nullif(regexp_extract(split_part(user_agent, '/', 2), '^[0-9]*'), '') AS major_version,
       count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT listener) AS listeners
FROM plays GROUP BY ALL
