-- The published columns of the leads in `segmented`.
SELECT
    fullvisitorid, session_count, total_pageviews,
    floor(100 * (total_time_on_site_sec / 60) + 0.5) / 100 AS total_minutes_on_site,
    unique_products_viewed, product_detail_views, add_to_cart_events, checkout_initiations,
    raw_score, propensity_score, score_decile, activation_tier, last_visit_unixts
FROM (${segment_scores})
