-- Traffic, orders and top-tier size of each account in the default window.
WITH top_tiers AS (SELECT account_id, count(*) AS leads FROM (${account_scores}) WHERE score_decile >= 9 GROUP BY ALL)
SELECT
    account_id,
    count(*) AS session_rows,
    count(DISTINCT [fullvisitorid]) AS visitors,
    coalesce(sum(totals.transactions), 0)::BIGINT AS conversions,
    coalesce(sum(totals.transactionrevenue), 0) / 1e6 / nullif(conversions, 0) AS order_value_usd,
    coalesce(max(leads), 0) AS tier_1_visitors
FROM (${window_sessions}) LEFT JOIN top_tiers USING (account_id)
GROUP BY account_id
