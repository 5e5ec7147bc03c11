-- One typed row per element of every readable lead file.
SELECT
    file_name, element_number,
    texts['fullVisitorId'] AS fullvisitorid,
    integers['session_count'] AS session_count,
    integers['total_pageviews'] AS total_pageviews,
    numbers['total_minutes_on_site'] AS total_minutes_on_site,
    integers['unique_products_viewed'] AS unique_products_viewed,
    integers['product_detail_views'] AS product_detail_views,
    integers['add_to_cart_events'] AS add_to_cart_events,
    integers['checkout_initiations'] AS checkout_initiations,
    numbers['raw_score'] AS raw_score,
    numbers['propensity_score'] AS propensity_score,
    integers['score_decile'] AS score_decile,
    texts['activation_tier'] AS activation_tier,
    integers['last_visit_unixts'] AS last_visit_unixts
FROM (${typed_lead_fields})
