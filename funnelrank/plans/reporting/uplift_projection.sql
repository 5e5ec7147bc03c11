-- The projection of each account under three capture rates.
SELECT
    account_id, capture_permille, conversions, order_value_usd, tier_1_visitors,
    tier_1_visitors * capture_permille // 1000 AS extra_conversions,
    extra_conversions * order_value_usd AS extra_revenue_usd,
    extra_revenue_usd * 10.5 AS extra_revenue_sek,
    extra_revenue_sek * 12 AS annual_revenue_sek,
    order_value_usd / nullif(target_roas, 0) * 0.8 AS projected_cpa_usd,
    projected_cpa_usd * (conversions + extra_conversions) AS projected_spend_usd
FROM (SELECT *, unnest([3, 10, 50])::BIGINT AS capture_permille FROM (${account_baselines}))
LEFT JOIN ad_accounts USING (account_id)
