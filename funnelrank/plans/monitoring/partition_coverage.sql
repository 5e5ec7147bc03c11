-- Rows and arrival times for every account and day.
WITH expected AS (
    SELECT
        account_id, unnest(generate_series(DATE '2017-03-01', DATE '2017-05-31', INTERVAL 1 DAY))::DATE AS session_date
    FROM (SELECT account_id FROM ad_accounts UNION SELECT account_id FROM web_sessions)
)
SELECT
    account_id, session_date,
    count(exported_at) AS session_rows,
    session_rows = 0 AS missing,
    min(exported_at) AS first_exported_at,
    max(exported_at) AS last_exported_at,
    count(*) FILTER (exported_at::DATE >= session_date + 2) AS late_rows
FROM expected LEFT JOIN web_sessions USING (account_id, session_date)
GROUP BY account_id, session_date
