-- The seven KPIs of the default window, rounded half away from zero in integer arithmetic.
WITH sums AS (
    SELECT
        count(*) AS n,
        count(DISTINCT fullvisitorid) AS users,
        sum(coalesce(totals.transactions, 0)) AS orders,
        sum(coalesce(totals.transactionrevenue, 0)) AS micros,
        sum(coalesce(totals.timeonsite, 0)) AS seconds
    FROM (${window_sessions})
)
SELECT
    n AS total_sessions,
    users AS total_users,
    orders::BIGINT AS total_conversions,
    sign(orders) * ((2000000 * abs(orders) + n) // (2 * n)) / 1e4 AS conversion_rate_pct,
    sign(micros * orders) * ((abs(micros) + 5000 * abs(orders)) // nullif(10000 * abs(orders), 0)) / 1e2
        AS average_order_value_usd,
    sign(seconds) * ((20 * abs(seconds) + n) // (2 * n)) / 1e1 AS average_session_duration_sec,
    sign(micros) * ((abs(micros) + 5000) // 10000) / 1e2 AS total_revenue_usd
FROM sums
