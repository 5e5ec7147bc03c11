-- The top tier of the default window under the export score.
WITH segmented AS (${window_sessions})
SELECT
    fullvisitorid, propensity_score,
    CASE WHEN last_visit_unixts BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(last_visit_unixts * 1000000)
    END AS last_visit_timestamp,
    activation_tier
FROM (${export_scores})
WHERE activation_tier = 'TIER_1_HIGH_INTENT'
