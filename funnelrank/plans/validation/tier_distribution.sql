-- Size and share of the tiers among non-buyers under the slim score.
WITH segmented AS (${window_sessions}),
leads AS (SELECT *, count(*) OVER () AS everyone FROM (${slim_scores}) WHERE NOT has_bought)
SELECT activation_tier, count(*) AS user_count, (20000 * count(*) + everyone) // (2 * everyone) / 100 AS share_pct
FROM (${segment_ranks})
GROUP BY activation_tier, everyone
