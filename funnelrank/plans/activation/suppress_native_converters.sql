-- The top-tier leads without a native conversion in the 30 days up to their run.
SELECT batch_id, run_at, fullvisitorid, propensity_score, last_visit_unixts
FROM scored_leads AS l
WHERE activation_tier = 'TIER_1_HIGH_INTENT' AND NOT EXISTS (
    SELECT * FROM native_conversions AS n
    WHERE n.fullvisitorid = l.fullvisitorid AND conversion_time BETWEEN run_at - INTERVAL 30 DAY AND run_at
)
