-- The cost report per account, normalized keyword and day.
SELECT
    account_id, lower(trim(keyword, ' ')) AS keyword, report_date,
    date_trunc('month', report_date)::DATE AS month_start,
    coalesce(sum(conversions), 0) AS orders,
    coalesce(sum(ad_clicks), 0) AS clicks,
    coalesce(sum(cost_micros), 0) AS cost
FROM keyword_costs
WHERE trim(keyword, ' ') <> ''
GROUP BY ALL
