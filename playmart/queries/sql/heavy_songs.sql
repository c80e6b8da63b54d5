SELECT artist, song, count(*) AS estimated_plays, sum(count(*)) OVER ()::BIGINT AS total_plays
FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song
QUALIFY estimated_plays >= 0.001 * total_plays
