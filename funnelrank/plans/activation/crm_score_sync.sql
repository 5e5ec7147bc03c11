-- The newest usable score of each CRM record's visitor. The tier labels sort from best to worst.
WITH newest AS (
    SELECT
        fullvisitorid, propensity_score, activation_tier, run_at AS scored_at,
        min(run_at) FILTER (activation_tier = 'TIER_1_HIGH_INTENT') OVER (PARTITION BY fullvisitorid) AS first_tier_1_at
    FROM scored_leads
    WHERE activation_tier IN ('TIER_1_HIGH_INTENT', 'TIER_2_WARM', 'TIER_3_BROWSER', 'TIER_4_LOW_SIGNAL')
        AND fullvisitorid <> '' AND propensity_score BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY fullvisitorid ORDER BY run_at DESC, batch_id DESC, propensity_score DESC, activation_tier
    ) = 1
)
SELECT record_id, newest.* FROM crm_contacts JOIN newest USING (fullvisitorid)
