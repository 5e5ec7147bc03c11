-- The browser tier of every account and month against the month before.
WITH months AS (${monthly_sessions}),
segmented AS (SELECT * REPLACE ({account_id: account_id, month_start: segment} AS segment) FROM months),
expected AS (
    SELECT account_id, unnest((SELECT list(DISTINCT segment) FROM months)) AS month_start
    FROM (SELECT DISTINCT account_id FROM months)
),
counts AS (
    SELECT account_id, month_start, count(*) FILTER (activation_tier = 'TIER_3_BROWSER') AS browsers
    FROM expected LEFT JOIN (SELECT segment.*, activation_tier FROM (${segment_scores})) USING (account_id, month_start)
    GROUP BY ALL
)
SELECT
    later.account_id, later.month_start,
    later.browsers AS tier_3_count,
    earlier.browsers AS previous_count,
    100 * (previous_count - tier_3_count) / nullif(previous_count, 0) AS shrink_pct,
    coalesce(shrink_pct > 15, false) AS alert
FROM counts AS later
LEFT JOIN counts AS earlier
    ON earlier.account_id = later.account_id AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
