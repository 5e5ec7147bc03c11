-- Per month, the known visitors without a purchase on days 1 to 20, and whether they bought on days 21 to 30.
WITH months AS (${monthly_sessions}),
segmented AS (SELECT * FROM months WHERE day(session_date) <= 20),
later AS (
    SELECT segment, fullvisitorid, sum(totals.transactions) AS orders
    FROM months
    WHERE day(session_date) BETWEEN 21 AND 30
    GROUP BY ALL
)
SELECT * EXCLUDE (orders), coalesce(orders, 0) > 0 AS bought
FROM (${segment_features}) LEFT JOIN later USING (segment, fullvisitorid)
WHERE fullvisitorid IS NOT NULL AND completed_purchases = 0 AND total_transactions = 0
