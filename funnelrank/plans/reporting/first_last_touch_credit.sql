-- Purchases by the visitor's first medium and the medium of the purchase.
WITH touches AS (
    SELECT
        fullvisitorid, totals,
        coalesce(trafficsource.medium, '(not set)') AS converting_medium,
        first_value(converting_medium) OVER (
            PARTITION BY fullvisitorid ORDER BY session_date, visitstarttime NULLS LAST, converting_medium
        ) AS first_medium
    FROM web_sessions
    WHERE fullvisitorid <> ''
)
SELECT
    first_medium, converting_medium,
    count(DISTINCT fullvisitorid) AS buyers,
    sum(totals.transactions)::BIGINT AS conversions,
    coalesce(sum(totals.transactionrevenue), 0)::BIGINT AS revenue_micros
FROM touches
WHERE totals.transactions > 0
GROUP BY ALL
