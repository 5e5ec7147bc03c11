-- The launch verdict of each account.
WITH medians AS (
    SELECT account_id, median(revenue_usd / transactions) AS median_order_usd
    FROM (${session_facts})
    WHERE transactions > 0
    GROUP BY account_id
)
SELECT
    account_id, visitors,
    100 * conversions / session_rows AS conversion_rate_pct,
    100 * tier_1_visitors / visitors AS tier_1_share_pct,
    median_order_usd,
    CASE
        WHEN conversion_rate_pct > 4 THEN 'not_starved'
        WHEN tier_1_share_pct < 5 THEN 'tier_too_narrow'
        WHEN tier_1_share_pct > 15 THEN 'tier_too_wide'
        ELSE 'ready'
    END AS verdict
FROM (${account_baselines}) LEFT JOIN medians USING (account_id)
