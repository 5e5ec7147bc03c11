-- The session rows of each visitor and visit id, added up.
SELECT
    fullvisitorid, visitid,
    count(*) AS session_rows,
    sum(COLUMNS([
        'pageviews', 'time_on_site_sec', 'transactions', 'bounced',
        'product_detail_views', 'add_to_cart_events', 'checkout_initiations', 'completed_purchases'
    ]))::BIGINT,
    max(visitstarttime) AS visitstarttime,
    count(*) - count(DISTINCT session_date) AS repeated_rows
FROM (${session_facts}) POSITIONAL JOIN (SELECT visitstarttime FROM web_sessions)
GROUP BY fullvisitorid, visitid
