-- One flat row per session row, with the funnel steps among its own hits.
SELECT
    fullvisitorid, visitid, session_date, account_id,
    device.devicecategory AS device_category,
    trafficsource.source AS source,
    trafficsource.medium AS medium,
    coalesce(totals.pageviews, 0) AS pageviews,
    coalesce(totals.timeonsite, 0) AS time_on_site_sec,
    coalesce(totals.transactions, 0) AS transactions,
    coalesce(totals.bounces, 0) AS bounced,
    coalesce(totals.transactionrevenue, 0) / 1e6 AS revenue_usd,
    len([a FOR a IN actions IF a = '2']) AS product_detail_views,
    len([a FOR a IN actions IF a = '3']) AS add_to_cart_events,
    len([a FOR a IN actions IF a = '5']) AS checkout_initiations,
    len([a FOR a IN actions IF a = '6']) AS completed_purchases
FROM (SELECT *, coalesce([h.ecommerceaction.action_type FOR h IN hits], []) AS actions FROM web_sessions)
