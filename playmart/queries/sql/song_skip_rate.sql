SELECT artist, song, count(*) AS measured, count(*) FILTER (next_ts - ts < length * 500) AS skipped,
       skipped / measured AS skip_rate
FROM session_steps WHERE next_ts IS NOT NULL AND length IS NOT NULL GROUP BY artist, song
