-- Training events with and without the uploaded tiers.
WITH counts AS (
    SELECT
        (SELECT coalesce(sum(totals.transactions), 0)::BIGINT FROM (${window_sessions})) AS conversions,
        count(*) FILTER (activation_tier = 'TIER_1_HIGH_INTENT') AS tier_1_events,
        count(*) FILTER (activation_tier = 'TIER_2_WARM') AS tier_2_events
    FROM (${lead_score_table})
)
SELECT
    *,
    conversions + tier_1_events AS training_events,
    training_events / nullif(conversions, 0) AS multiplier,
    (training_events + tier_2_events) / nullif(conversions, 0) AS multiplier_with_tier_2
FROM counts
