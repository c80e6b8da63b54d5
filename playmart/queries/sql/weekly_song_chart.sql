WITH chart AS (
    SELECT week_start, row_number()
               OVER (PARTITION BY week_start ORDER BY plays DESC, song_id)::INT AS position,
           song_id, plays
    FROM (
        SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays
        FROM facts WHERE ts IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
    )
    QUALIFY position <= 40
)
SELECT *,
       (SELECT position FROM chart AS past
       WHERE past.song_id = chart.song_id
       AND past.week_start = chart.week_start - 7) AS previous_position,
       (SELECT count(*)::INT FROM chart AS past
       WHERE past.song_id = chart.song_id AND past.week_start <= chart.week_start) AS weeks_on_chart
FROM chart
