WITH started AS (
    SELECT *, min(start_time) FILTER (level = 'free') OVER (PARTITION BY user_id) AS first_free
    FROM listener_plays
), upgraded AS (
    SELECT *, min(start_time) FILTER (level = 'paid' AND start_time > first_free)
               OVER (PARTITION BY user_id) AS first_paid FROM started
)
SELECT user_id, first_free, first_paid,
       count(*) FILTER (first_paid IS NULL OR start_time < first_paid) AS free_plays_before,
       (epoch_ms(first_paid) - epoch_ms(first_free)) / 86400000 AS days_to_upgrade,
       count(*) FILTER (start_time > first_paid) > 0 AS reverted
FROM upgraded WHERE level = 'free' GROUP BY user_id, first_free, first_paid
