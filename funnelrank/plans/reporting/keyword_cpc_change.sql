-- Cost per click before and after May 1, by account and keyword band.
WITH days AS (
    SELECT
        *, report_date < DATE '2017-05-01' AS early,
        sum(orders) OVER (PARTITION BY account_id, keyword, month_start) AS month_orders
    FROM (${keyword_days})
),
bands AS (
    SELECT account_id, keyword, if(bool_or(early AND month_orders >= 30), 'head', 'mid_funnel') AS band
    FROM days
    GROUP BY account_id, keyword
    HAVING sum(clicks) FILTER (early) > 0 AND sum(clicks) FILTER (NOT early) > 0
)
SELECT
    account_id, band,
    count(DISTINCT keyword) AS keywords,
    sum(cost) FILTER (early) / 1e6 / sum(clicks) FILTER (early) AS cpc_before,
    sum(cost) FILTER (NOT early) / 1e6 / sum(clicks) FILTER (NOT early) AS cpc_after,
    cpc_after / nullif(cpc_before, 0) AS cpc_ratio
FROM days JOIN bands USING (account_id, keyword)
GROUP BY account_id, band
