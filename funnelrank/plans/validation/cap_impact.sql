-- The same leads ranked again with one cap, or all of them, lifted.
WITH segmented AS (${window_sessions}),
variants(lifted_cap, places) AS (
    VALUES ('product_detail_view', [1]), ('add_to_cart', [2]), ('checkout_initiation', [3]),
        ('unique_products_viewed', [4]), ('session_count', [5]), ('time_on_site_min', [6]), ('all', [1, 2, 3, 4, 5, 6])
),
capped AS (SELECT *, unnest((SELECT list(variants) FROM variants)) AS variant FROM (${segment_scores})),
leads AS (
    SELECT
        variant.lifted_cap AS segment, fullvisitorid, score_decile AS capped_decile,
        len([i FOR i IN variant.places IF signals[i] > caps[i]]) > 0 AS over_cap,
        list_reduce(
            [if(list_contains(variant.places, i), signals[i] * weights[i], points[i]) FOR i IN range(1, 8)],
            lambda a, b: a + b
        ) AS exact_score
    FROM capped
)
SELECT
    lifted_cap,
    count(*) FILTER (over_cap) AS visitors_over_cap,
    count(*) FILTER (score_decile <> capped_decile) AS decile_changes,
    max(exact_score) AS highest_raw,
    avg(exact_propensity) FILTER (score_decile >= 9) AS tier_1_mean_propensity
FROM variants LEFT JOIN (${segment_ranks}) ON lifted_cap = segment
GROUP BY lifted_cap
