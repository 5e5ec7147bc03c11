-- Later buyers per decile.
WITH around_cut AS (SELECT *, 0 AS segment, session_date - DATE '2017-04-21' AS days_after FROM web_sessions)
SELECT
    decile,
    count(*) AS scored_users,
    count(*) FILTER (bought) AS converters,
    (200000 * converters + scored_users) // (2 * scored_users) / 1000 AS holdout_conversion_rate_pct
FROM (${holdout_outcomes})
GROUP BY decile
