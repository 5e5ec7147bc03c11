-- Score bounds and tier cut-offs per account under the default weights.
WITH segmented AS (SELECT * REPLACE (account_id AS segment) FROM (${window_sessions}))
SELECT
    segment AS account_id, lowest, highest,
    min(exact_score) FILTER (activation_tier = 'TIER_1_HIGH_INTENT') AS tier_1_cut_off,
    min(exact_score) FILTER (activation_tier = 'TIER_2_WARM') AS tier_2_cut_off,
    min(exact_score) FILTER (activation_tier = 'TIER_3_BROWSER') AS tier_3_cut_off,
    min(exact_score) FILTER (activation_tier = 'TIER_4_LOW_SIGNAL') AS tier_4_cut_off
FROM (${segment_scores})
GROUP BY ALL
