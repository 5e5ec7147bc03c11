-- One row per product of every view, cart and checkout hit.
WITH hit_rows AS (
    SELECT fullvisitorid, visitid, session_date, generate_subscripts(hits, 1) AS hit_position, unnest(hits) AS hit
    FROM web_sessions
)
SELECT
    fullvisitorid, visitid, session_date, hit_position,
    hit.ecommerceaction.action_type AS action_type,
    generate_subscripts(hit.product, 1) AS product_position,
    unnest([p.productsku FOR p IN hit.product]) AS productsku
FROM hit_rows
WHERE hit.ecommerceaction.action_type IN ('2', '3', '5')
