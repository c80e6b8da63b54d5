WITH cohorts AS (
    SELECT listener, date_trunc('week', min(start_time))::DATE AS cohort_week FROM listener_plays
    GROUP BY listener
)
SELECT cohort_week, ((start_time::DATE - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT listener) AS listeners,
       cohort_size, count(DISTINCT listener) / cohort_size AS retention
FROM listener_plays JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM cohorts) USING (listener)
GROUP BY cohort_week, weeks_since, cohort_size
