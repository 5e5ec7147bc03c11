-- Features and full raw score of every visitor in each segment of `segmented`: session rows with a `segment` column.
WITH credited AS (
    SELECT
        *,
        coalesce([h.ecommerceaction.action_type FOR h IN hits], []) AS actions,
        flatten([
            [p.productsku FOR p IN h.product] FOR h IN hits IF h.ecommerceaction.action_type IN ('2', '3', '5')
        ]) AS skus,
        count(fullvisitorid || visitid) OVER (PARTITION BY segment, fullvisitorid, visitid) AS credit
    FROM segmented
),
summed AS (
    SELECT
        segment, fullvisitorid,
        count(*) AS session_rows,
        count(DISTINCT visitid) AS session_count,
        coalesce(sum(totals.pageviews), 0)::BIGINT AS total_pageviews,
        coalesce(sum(totals.timeonsite), 0)::BIGINT AS total_time_on_site_sec,
        coalesce(sum(totals.transactions), 0)::BIGINT AS total_transactions,
        sum(credit * len([a FOR a IN actions IF a = '2']))::BIGINT AS product_detail_views,
        sum(credit * len([a FOR a IN actions IF a = '3']))::BIGINT AS add_to_cart_events,
        sum(credit * len([a FOR a IN actions IF a = '5']))::BIGINT AS checkout_initiations,
        sum(credit * len([a FOR a IN actions IF a = '6']))::BIGINT AS completed_purchases,
        if(fullvisitorid IS NULL, 0, len(list_distinct(flatten(list(skus))))) AS unique_products_viewed,
        coalesce(sum(totals.bounces), 0)::DOUBLE / count(*) AS bounce_rate,
        max(visitstarttime) AS last_visit_unixts
    FROM credited
    GROUP BY segment, fullvisitorid
)
SELECT
    *,
    [
        product_detail_views, add_to_cart_events, checkout_initiations, unique_products_viewed, session_count,
        total_time_on_site_sec / 60, bounce_rate
    ] AS signals,
    -- Default caps and weights of the signals.
    [20, 10, 5, 15, 8, 30, NULL] AS caps,
    [3, 8, 15, 2, 4, 1, -5] AS weights,
    [least(signals[i], caps[i]) * weights[i] FOR i IN range(1, 8)] AS points,
    list_reduce(points, lambda a, b: a + b) AS exact_score
FROM summed
