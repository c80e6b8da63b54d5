WITH runs AS (
    SELECT user_id, location, ts AS starts, ts + floor(length)::BIGINT * 1000 AS stops
    FROM listener_plays WHERE location <> '' AND length BETWEEN 1 AND 86400
), stretches AS (
    -- Nothing starts or stops inside a stretch.
    SELECT user_id, since, lead(since) OVER (PARTITION BY user_id ORDER BY since) - since AS lasts
    FROM (SELECT DISTINCT user_id, unnest([starts, stops]) AS since FROM runs)
), active AS (
    SELECT runs.user_id, since, lasts, count(DISTINCT location) AS locations
    FROM stretches
    JOIN runs ON runs.user_id = stretches.user_id AND starts <= since AND since < stops
    GROUP BY ALL
)
SELECT user_id, sum(lasts)::BIGINT AS active_ms,
       (sum(lasts) FILTER (locations > 1))::BIGINT AS shared_ms,
       epoch_ms(min(since) FILTER (locations > 1)) AS first_shared, max(locations) AS peak_locations
FROM active GROUP BY user_id HAVING peak_locations > 1
