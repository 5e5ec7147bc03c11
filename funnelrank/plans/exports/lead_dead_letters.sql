-- The scored leads that fail validation, with the first reason.
SELECT
    batch_id, fullvisitorid, propensity_score, activation_tier, last_visit_unixts,
    CASE
        WHEN activation_tier NOT IN ('TIER_1_HIGH_INTENT', 'TIER_2_WARM', 'TIER_3_BROWSER', 'TIER_4_LOW_SIGNAL')
            THEN 'unknown_tier'
        WHEN coalesce(fullvisitorid, '') = '' THEN 'missing_id'
        WHEN propensity_score IS NULL OR isnan(propensity_score) THEN 'invalid_score'
        WHEN propensity_score NOT BETWEEN 0 AND 100 THEN 'score_out_of_range'
        WHEN coalesce(last_visit_unixts, 0) NOT BETWEEN 1 AND 253402300799 THEN 'invalid_time'
    END AS reject_reason
FROM scored_leads
WHERE reject_reason IS NOT NULL
