-- Days from the first sighting of a click to its conversion.
WITH clicks AS (SELECT gclid, min(clicked_at) AS clicked_at FROM (${ad_clicks}) GROUP BY gclid),
lags AS (
    SELECT account_id, (epoch_us(conversion_time) - epoch_us(clicked_at)) / 864e8 AS days
    FROM (SELECT DISTINCT * FROM native_conversions) AS n
    LEFT JOIN clicks ON n.gclid = clicks.gclid AND clicked_at <= conversion_time
)
SELECT
    account_id,
    count(*) AS conversions,
    count(days) AS matched,
    count(*) FILTER (days <= 14) AS within_14_days,
    quantile_cont(days, 0.5) AS median_lag_days,
    quantile_cont(days, 0.95) AS p95_lag_days
FROM lags
GROUP BY account_id
