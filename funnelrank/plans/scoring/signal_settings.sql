-- The usable weights and caps of the settings registry, with the place of their signal in the score.
SELECT
    * REPLACE (if(isfinite(weight), weight, NULL) AS weight, if(feature = 'bounce_penalty', NULL, cap) AS cap),
    list_position(
        [
            'product_detail_view', 'add_to_cart', 'checkout_initiation', 'unique_products_viewed', 'session_count',
            'time_on_site_min', 'bounce_penalty'
        ],
        feature
    ) AS place
FROM score_settings
