-- The addressable leads with the default route of their tier.
WITH routes(activation_tier, destination, conversion_name, min_bid_pct, max_bid_pct) AS (
    VALUES
        ('TIER_1_HIGH_INTENT', 'upload', 'Predictive Lead Score - Tier 1', NULL::BIGINT, 20::BIGINT),
        ('TIER_2_WARM', 'retargeting', 'Predictive Lead Score - Tier 2', 5, 10),
        ('TIER_3_BROWSER', 'awareness', NULL, -10, NULL)
)
SELECT fullvisitorid, activation_tier, propensity_score, destination, conversion_name, min_bid_pct, max_bid_pct
FROM (${lead_score_table}) JOIN routes USING (activation_tier)
WHERE fullvisitorid <> ''
