-- The first candidate of each conversion that has not been delivered.
WITH valid_leads AS (
    SELECT *, propensity_score AS amount
    FROM scored_leads
    WHERE activation_tier = 'TIER_1_HIGH_INTENT' AND ${is_valid_lead}
    QUALIFY row_number() OVER (PARTITION BY fullvisitorid, last_visit_unixts ORDER BY run_at, batch_id, amount DESC) = 1
)
SELECT click_id, conversion_name, conversion_time, conversion_value, conversion_currency, batch_id
FROM (${conversion_cells}) AS c
ANTI JOIN (${delivered_conversions}) AS d
    ON c.click_id = d.click_id AND c.conversion_name = d.conversion_name
    AND c.last_visit_unixts * 1000000 = epoch_us(d.conversion_time)
