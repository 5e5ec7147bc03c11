-- The KPIs by medium, source and device, with subtotals.
SELECT
    (3 - bit_count(grouping(medium, source, device_category)))::BIGINT AS depth,
    medium, source, device_category,
    count(*) AS total_sessions,
    count(DISTINCT fullvisitorid) AS total_users,
    sum(transactions)::BIGINT AS total_conversions,
    100 * avg(transactions) AS conversion_rate_pct,
    fsum(revenue_usd) / nullif(sum(transactions), 0) AS average_order_value_usd,
    avg(time_on_site_sec) AS average_session_duration_sec,
    fsum(revenue_usd) AS total_revenue_usd
FROM (${session_facts})
GROUP BY ROLLUP (medium, source, device_category)
HAVING count(*) > 0
