-- All visitors of the default window on six levels.
WITH segmented AS (${window_sessions}),
levels(intent_level) AS (
    VALUES ('CONVERTED'), ('TIER_1_HIGH_INTENT'), ('TIER_2_WARM'), ('TIER_3_BROWSER'), ('TIER_4_LOW_SIGNAL'),
        ('UNSCORED')
)
SELECT
    intent_level,
    count(segment) AS visitors,
    100 * count(segment) / nullif(sum(count(segment)) OVER (), 0) AS share_pct,
    coalesce(sum(add_to_cart_events), 0)::BIGINT AS add_to_cart_events,
    coalesce(sum(checkout_initiations), 0)::BIGINT AS checkout_initiations,
    coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions
FROM levels LEFT JOIN (${segment_levels}) USING (intent_level)
GROUP BY intent_level
