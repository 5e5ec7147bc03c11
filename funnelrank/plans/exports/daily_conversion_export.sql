-- The valid members of the export audience as conversions.
WITH valid_leads AS (SELECT * FROM (${audience_leads}) WHERE ${is_valid_lead})
SELECT click_id, conversion_name, conversion_time, conversion_value, conversion_currency FROM (${conversion_cells})
