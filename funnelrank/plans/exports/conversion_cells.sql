-- Formats `valid_leads`, rows with an id, a visit time and an `amount`. Scaled by 2^64, the amount is an exact integer.
SELECT
    'LEAD_SCORE_' || fullvisitorid AS click_id,
    'Predictive Lead Score - Tier 1' AS conversion_name,
    strftime(make_timestamp(floor(last_visit_unixts)::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S+00:00') AS conversion_time,
    printf('%d.%02d', cents // 100, cents % 100) AS conversion_value,
    'USD' AS conversion_currency,
    *
FROM (SELECT *, ((100 * (amount * 2 ** 64)::HUGEINT + (1::HUGEINT << 63)) >> 64)::BIGINT AS cents FROM valid_leads)
