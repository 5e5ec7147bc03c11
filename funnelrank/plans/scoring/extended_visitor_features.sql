-- Recency, main device and main source of every known visitor.
WITH known AS (
    SELECT
        fullvisitorid, session_date,
        device.devicecategory AS category,
        trafficsource.source AS origin,
        count(device.devicecategory) OVER (PARTITION BY fullvisitorid, device.devicecategory) AS device_rows,
        count(trafficsource.source) OVER (PARTITION BY fullvisitorid, trafficsource.source) AS source_rows
    FROM web_sessions
    WHERE fullvisitorid IS NOT NULL
)
SELECT
    fullvisitorid,
    count(*) AS session_rows,
    count(DISTINCT session_date) AS active_days,
    (SELECT max(session_date) FROM web_sessions) - max(session_date) AS recency_days,
    first(category ORDER BY device_rows DESC, category) AS main_device,
    max(device_rows) / nullif(count(category), 0) AS device_consistency,
    first(origin ORDER BY source_rows DESC, origin) AS main_source,
    max(source_rows) / nullif(count(origin), 0) AS source_loyalty
FROM known
GROUP BY fullvisitorid
