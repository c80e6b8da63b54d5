WITH visits AS (
    SELECT DISTINCT user_id, ts, page FROM log_data WHERE user_id <> '' AND ts IS NOT NULL
), chains AS (
    SELECT date_trunc('week', epoch_ms(advert.ts))::DATE AS week_start,
           [count(DISTINCT advert.user_id), count(DISTINCT upgrade.user_id),
            count(DISTINCT submit.user_id)] AS reached
    FROM visits advert
    LEFT JOIN (FROM visits WHERE page = 'Upgrade') upgrade ON upgrade.user_id = advert.user_id
        AND upgrade.ts > advert.ts AND upgrade.ts <= advert.ts + 28 * 86400000::BIGINT
    LEFT JOIN (FROM visits WHERE page = 'Submit Upgrade') submit ON submit.user_id = advert.user_id
        AND submit.ts > upgrade.ts AND submit.ts <= advert.ts + 28 * 86400000::BIGINT
    WHERE advert.page = 'Advert'
    GROUP BY week_start
)
SELECT week_start, step, page, reached[step] AS listeners, reached[step] / reached[1] AS conversion
FROM chains, (VALUES (1, 'Advert'), (2, 'Upgrade'), (3, 'Submit Upgrade')) steps(step, page)
