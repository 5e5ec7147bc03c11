-- Ranks `leads`, rows with a `segment`, a `fullvisitorid` and an `exact_score`, within each segment.
SELECT
    *,
    floor(100 * exact_score + 0.5) / 100 AS raw_score,
    100 * (exact_score - lowest) / nullif(highest - lowest, 0) AS exact_propensity,
    floor(100 * exact_propensity + 0.5) / 100 AS propensity_score,
    CASE
        WHEN score_decile <= 3 THEN 'TIER_4_LOW_SIGNAL'
        WHEN score_decile <= 6 THEN 'TIER_3_BROWSER'
        WHEN score_decile <= 8 THEN 'TIER_2_WARM'
        ELSE 'TIER_1_HIGH_INTENT'
    END AS activation_tier
FROM (
    SELECT
        *,
        min(exact_score) OVER (PARTITION BY segment) AS lowest,
        max(exact_score) OVER (PARTITION BY segment) AS highest,
        ntile(10) OVER (PARTITION BY segment ORDER BY exact_score, fullvisitorid NULLS FIRST) AS score_decile
    FROM leads
)
