-- One row per hit.
SELECT
    fullvisitorid, visitid, session_date,
    generate_subscripts(hits, 1) AS hit_position,
    unnest([h.ecommerceaction.action_type FOR h IN hits]) AS action_type
FROM web_sessions
