-- Each month's leads on the scale and cut-offs of the month before.
WITH segmented AS (${monthly_sessions}),
scores AS (${segment_scores}),
cut_offs AS (
    SELECT segment + INTERVAL 1 MONTH AS next_month, activation_tier AS tier, lowest AS low, highest AS high,
        min(exact_score) AS cut_off
    FROM scores
    GROUP BY ALL
)
SELECT
    segment AS month_start, fullvisitorid, raw_score, activation_tier AS ranked_tier,
    CASE WHEN high > low THEN greatest(0, least(100, 100 * (exact_score - low) / (high - low))) END AS frozen_score,
    coalesce(min(tier) FILTER (exact_score >= cut_off), 'TIER_4_LOW_SIGNAL') AS frozen_tier
FROM scores JOIN cut_offs ON segment = next_month
GROUP BY ALL
