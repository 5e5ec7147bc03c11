-- Defective rows per account and day.
WITH inspected AS (
    SELECT
        *,
        count(fullvisitorid || visitid) OVER (PARTITION BY fullvisitorid, visitid) AS rows_of_visit,
        coalesce(list_contains([h.ecommerceaction.action_type FOR h IN hits], '6'), false) AS by_hit,
        coalesce(totals.transactions, 0) > 0 AS by_total
    FROM web_sessions
)
SELECT
    account_id, session_date,
    count(*) AS session_rows,
    count(*) FILTER (coalesce(fullvisitorid, '') = '') AS missing_visitor,
    count(*) FILTER (visitid IS NULL) AS missing_visit,
    count(*) FILTER (coalesce(visitstarttime, 0) <= 0) AS bad_start,
    count(*) FILTER (rows_of_visit > 1) AS shared_visit,
    count(*) FILTER (coalesce(len(hits), 0) = 0) AS without_hits,
    count(*) FILTER (by_hit AND NOT by_total) AS hit_only_purchase,
    count(*) FILTER (by_total AND NOT by_hit) AS total_only_purchase
FROM inspected
GROUP BY ALL
