-- Distinct visitors per product and funnel step.
WITH touches AS (
    SELECT
        account_id, fullvisitorid, hit.ecommerceaction.action_type AS code,
        unnest([p.productsku FOR p IN hit.product]) AS productsku
    FROM (SELECT account_id, fullvisitorid, unnest(hits) AS hit FROM web_sessions)
)
SELECT
    account_id, productsku,
    count(DISTINCT fullvisitorid) FILTER (code = '2') AS viewers,
    count(DISTINCT fullvisitorid) FILTER (code = '3') AS carters,
    count(DISTINCT fullvisitorid) FILTER (code = '5') AS checkout_starters,
    count(DISTINCT fullvisitorid) FILTER (code = '6') AS buyers,
    count(DISTINCT fullvisitorid) FILTER (code IN ('3', '6')) - buyers AS abandoners,
    100 * abandoners / nullif(carters, 0) AS abandonment_pct
FROM touches
WHERE fullvisitorid <> '' AND productsku <> '' AND code IN ('2', '3', '5', '6')
GROUP BY account_id, productsku
