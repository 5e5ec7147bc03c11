-- The conversions of every account whose settings are usable. The tier labels sort from best to worst.
WITH settled AS (
    SELECT
        s.*,
        coalesce(minimum_tier, 'TIER_1_HIGH_INTENT') AS lowest_tier,
        coalesce(value_multiplier, 1) AS multiplier,
        conversion_action AS own_name,
        conversion_currency AS own_currency
    FROM (${account_scores}) AS s LEFT JOIN ad_accounts USING (account_id)
),
valid_leads AS (
    SELECT *, propensity_score * multiplier AS amount
    FROM settled
    WHERE lowest_tier IN ('TIER_1_HIGH_INTENT', 'TIER_2_WARM', 'TIER_3_BROWSER', 'TIER_4_LOW_SIGNAL')
        AND multiplier >= 0 AND isfinite(multiplier) AND activation_tier <= lowest_tier AND ${is_valid_lead}
)
SELECT
    account_id, click_id, coalesce(own_name, conversion_name) AS conversion_name, conversion_time, conversion_value,
    coalesce(own_currency, conversion_currency) AS conversion_currency
FROM (${conversion_cells})
