-- The points behind each lead's score.
WITH segmented AS (${window_sessions})
SELECT
    fullvisitorid, activation_tier,
    points[1] AS view_points, points[2] AS cart_points, points[3] AS checkout_points, points[4] AS product_points,
    points[5] AS session_points, points[6] AS minute_points, points[7] + 0 AS bounce_points,
    (['view', 'cart', 'checkout', 'product', 'session', 'minute'])[list_position(points, list_max(points[1:6]))]
        AS top_signal,
    len([i FOR i IN range(1, 7) IF signals[i] > caps[i]]) AS capped_signals
FROM (${segment_scores})
