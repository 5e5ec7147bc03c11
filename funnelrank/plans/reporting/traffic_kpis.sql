-- Traffic per account and month.
SELECT
    *, pageviews / sessions AS pageviews_per_session, conversions / day(last_day(month_start)) AS conversions_per_day
FROM (
    SELECT
        account_id, date_trunc('month', session_date)::DATE AS month_start,
        count(*) AS sessions, sum(pageviews)::BIGINT AS pageviews, sum(transactions)::BIGINT AS conversions
    FROM (${session_facts})
    GROUP BY ALL
)
