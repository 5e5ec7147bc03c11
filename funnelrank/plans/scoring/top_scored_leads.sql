-- The thousand best leads.
SELECT * EXCLUDE (last_visit_unixts)
FROM (${lead_score_table})
ORDER BY propensity_score DESC, fullvisitorid NULLS FIRST
LIMIT 1000
