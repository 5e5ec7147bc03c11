-- Size, share and propensity range of each tier.
SELECT
    activation_tier,
    count(*) AS user_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    min(propensity_score) AS min_propensity,
    avg(propensity_score) AS mean_propensity,
    max(propensity_score) AS max_propensity
FROM (${lead_score_table})
GROUP BY activation_tier
