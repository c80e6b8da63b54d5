SELECT strftime(clock, '%Y-%m-%d %H:%M:%S') AS start_time,
       hour(clock)::INT AS hour, day(clock)::INT AS day, weekofyear(clock)::INT AS week,
       month(clock)::INT AS month, year(clock)::INT AS year, (dayofweek(clock) + 1)::INT AS weekday
FROM (SELECT DISTINCT timezone('America/New_York', timezone('UTC', clock)) AS clock FROM seconds)
