-- Delivered conversions with the native purchases that follow them within 14 days.
WITH purchases AS (
    SELECT DISTINCT
        conversion_id, conversion_time AS bought_at, value_micros,
        unnest([gclid, 'LEAD_SCORE_' || fullvisitorid]) AS click_id
    FROM native_conversions
)
SELECT
    click_id, conversion_name, conversion_time,
    count(*) AS native_matches,
    min(bought_at) AS first_native_at,
    coalesce(sum(value_micros), 0)::BIGINT AS native_value_micros
FROM (${delivered_conversions}) JOIN purchases USING (click_id)
WHERE bought_at BETWEEN conversion_time AND conversion_time + INTERVAL 14 DAY
GROUP BY ALL
