-- An outline of each session built from tag events.
SELECT
    account_id, fullvisitorid, visitid, visitstarttime, session_date, totals.*,
    array_to_string([h.ecommerceaction.action_type FOR h IN hits], '') AS action_path,
    coalesce(list_sum([len(h.product) FOR h IN hits]), 0)::BIGINT AS product_count
FROM (${nested_event_sessions})
