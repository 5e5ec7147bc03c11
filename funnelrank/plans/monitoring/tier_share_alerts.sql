-- The top tier's share in each account and run, by rank and by the account's first cut-off.
WITH segmented AS (SELECT * REPLACE ({account_id: account_id, as_of: segment} AS segment) FROM (${run_sessions})),
history AS (SELECT segment.*, raw_score, score_decile >= 9 AS is_top FROM (${segment_scores})),
cut_offs AS (
    SELECT account_id, first(raw_score ORDER BY as_of, raw_score) AS cut_off FROM history WHERE is_top GROUP BY ALL
),
limits AS (
    SELECT
        account_id,
        if(isnan(tier_1_min_share_pct), NULL, tier_1_min_share_pct) AS low,
        if(isnan(tier_1_max_share_pct), NULL, tier_1_max_share_pct) AS high
    FROM ad_accounts
)
SELECT
    account_id, as_of,
    count(*) AS scored_visitors,
    100 * sum(is_top::INTEGER) / count(*) AS ranked_share_pct,
    cut_off,
    100 * sum((raw_score >= cut_off)::INTEGER) / count(*) AS frozen_share_pct,
    coalesce(
        ranked_share_pct NOT BETWEEN coalesce(low, 15) AND coalesce(high, 25)
        OR frozen_share_pct NOT BETWEEN coalesce(low, 15) AND coalesce(high, 25),
        false
    ) AS alert
FROM history LEFT JOIN cut_offs USING (account_id) LEFT JOIN limits USING (account_id)
GROUP BY account_id, as_of, cut_off, low, high
