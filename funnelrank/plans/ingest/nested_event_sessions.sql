-- The distinct tag events, grouped by their session id into rows shaped like the session export.
WITH keyed AS (
    SELECT
        *,
        ([p.value.int_value FOR p IN event_params IF p.key = 'session_id'])[1] AS visitid,
        CASE event_name
            WHEN 'view_item' THEN '2' WHEN 'add_to_cart' THEN '3' WHEN 'begin_checkout' THEN '5'
            WHEN 'purchase' THEN '6' ELSE '0'
        END AS code
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM tag_events)
)
SELECT
    account_id, user_pseudo_id AS fullvisitorid, visitid,
    epoch(date_trunc('second', min(event_timestamp)))::BIGINT AS visitstarttime,
    min(event_timestamp)::DATE AS session_date,
    {
        pageviews: count(*) FILTER (event_name = 'page_view'),
        timeonsite: (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) // 1000000,
        transactions: count(*) FILTER (code = '6'),
        transactionrevenue: coalesce(sum(revenue_micros) FILTER (code = '6'), 0)::BIGINT,
        bounces: (count(*) FILTER (event_name <> 'session_start') <= 1)::BIGINT
    } AS totals,
    list(
        {ecommerceaction: {action_type: code}, product: [{productsku: i.item_id} FOR i IN event_items]}
        ORDER BY event_timestamp, code
    ) AS hits
FROM keyed
WHERE user_pseudo_id IS NOT NULL AND visitid IS NOT NULL
GROUP BY account_id, user_pseudo_id, visitid
