-- The summary of a run whose export depends on the holdout lift.
WITH gate AS (
    SELECT
        coalesce(max(scored_users) FILTER (decile = 10), 0) AS top_users,
        coalesce(max(converters) FILTER (decile = 10), 0) AS top_converters,
        coalesce(max(scored_users) FILTER (decile = 1), 0) AS bottom_users,
        coalesce(max(converters) FILTER (decile = 1), 0) AS bottom_converters,
        top_converters > 0 AND top_converters * bottom_users >= 3 * bottom_converters * top_users AS gate_passed
    FROM (${holdout_validation})
),
audience AS (SELECT ${is_valid_lead} AS is_valid FROM (${audience_leads}) WHERE (SELECT gate_passed FROM gate))
SELECT
    total_sessions, total_conversions,
    (SELECT count(*) FROM (${lead_score_table})) AS scored_visitors,
    gate.*,
    (SELECT count(*) FROM audience WHERE is_valid) AS exported_rows,
    (SELECT count(*) FROM audience WHERE NOT is_valid) AS rejected_rows
FROM (${baseline_kpis}) POSITIONAL JOIN gate
