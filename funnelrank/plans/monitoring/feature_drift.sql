-- The population stability index of each capped feature against the month before.
WITH segmented AS (${monthly_sessions}),
clamped AS (
    SELECT
        segment AS month_start,
        unnest([
            'product_detail_views', 'add_to_cart_events', 'checkout_initiations', 'unique_products_viewed',
            'session_count', 'minutes'
        ]) AS feature,
        unnest(caps[1:6]) AS cap,
        unnest([greatest(0, least(floor(signals[i]), caps[i])) FOR i IN range(1, 7)]) AS bin
    FROM (${segment_features})
    WHERE completed_purchases = 0
),
bins AS (
    SELECT month_start, feature, cap, count(*) AS visitors, avg(bin) AS mean_value, unnest(range(cap + 1)) AS bin
    FROM clamped
    GROUP BY month_start, feature, cap
),
shares AS (
    SELECT month_start, feature, bin, mean_value, (count(clamped.cap) + 1) / (visitors + bins.cap + 1) AS share
    FROM bins LEFT JOIN clamped USING (month_start, feature, bin)
    GROUP BY month_start, feature, bin, mean_value, visitors, bins.cap
)
SELECT
    p.month_start, p.feature, p.mean_value, q.mean_value AS previous_mean,
    sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares AS p
JOIN shares AS q ON p.feature = q.feature AND p.bin = q.bin AND q.month_start = p.month_start - INTERVAL 1 MONTH
GROUP BY ALL
