-- The ten non-buyers with the most pageviews.
SELECT
    fullvisitorid, session_count, total_pageviews,
    sign(total_time_on_site_sec) * ((abs(total_time_on_site_sec) + 3) // 6) / 10 AS minutes_on_site,
    total_transactions AS purchases
FROM (${visitor_features})
WHERE total_transactions = 0
ORDER BY total_pageviews DESC, session_count DESC, fullvisitorid NULLS FIRST
LIMIT 10
