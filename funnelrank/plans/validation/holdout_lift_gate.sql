-- The top and bottom decile of each account, and whether to pause.
WITH around_cut AS (SELECT *, account_id AS segment, session_date - DATE '2017-04-21' AS days_after FROM web_sessions)
SELECT
    segment AS account_id,
    count(*) FILTER (decile = 10) AS top_users,
    count(*) FILTER (decile = 10 AND bought) AS top_converters,
    count(*) FILTER (decile = 1) AS bottom_users,
    count(*) FILTER (decile = 1 AND bought) AS bottom_converters,
    (top_converters / nullif(top_users, 0)) / (nullif(bottom_converters, 0) / bottom_users) AS lift,
    top_converters = 0 OR top_converters * bottom_users < 3 * bottom_converters * top_users AS pause
FROM (${holdout_outcomes})
GROUP BY segment
