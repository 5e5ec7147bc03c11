-- The valid top-tier elements of the files in which every tier is known, as conversions.
WITH file_leads AS (
    SELECT
        texts['fullVisitorId'] AS fullvisitorid,
        numbers['propensity_score'] AS propensity_score,
        numbers['last_visit_unixts'] AS last_visit_unixts,
        coalesce(texts['activation_tier'], '') AS tier
    FROM (${typed_lead_fields})
    QUALIFY bool_and(tier IN ('TIER_1_HIGH_INTENT', 'TIER_2_WARM', 'TIER_3_BROWSER', 'TIER_4_LOW_SIGNAL'))
        OVER (PARTITION BY file_name)
),
valid_leads AS (
    SELECT *, propensity_score AS amount FROM file_leads WHERE tier = 'TIER_1_HIGH_INTENT' AND ${is_valid_lead}
)
SELECT click_id, conversion_name, conversion_time, conversion_value, conversion_currency FROM (${conversion_cells})
