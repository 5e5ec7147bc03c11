-- The holdout test at each Monday.
WITH cuts AS (SELECT unnest(generate_series(DATE '2017-03-20', DATE '2017-05-22', INTERVAL 7 DAY))::DATE AS segment),
around_cut AS (
    SELECT *, session_date - segment AS days_after
    FROM web_sessions JOIN cuts ON session_date BETWEEN segment - 20 AND segment + 9
)
SELECT
    segment AS cut_date,
    count(*) AS scored_users,
    count(*) FILTER (bought) AS converters,
    100 * avg(bought::INTEGER) FILTER (decile = 10) AS top_rate_pct,
    100 * avg(bought::INTEGER) FILTER (decile = 1) AS bottom_rate_pct,
    nullif(corr(decile, bought::INTEGER), 'NaN') AS decile_correlation,
    count(*) FILTER (decile = 10 AND bought) = 0
        OR count(*) FILTER (decile = 10 AND bought) * count(*) FILTER (decile = 1)
            < 3 * count(*) FILTER (decile = 1 AND bought) * count(*) FILTER (decile = 10) AS pause
FROM (${holdout_outcomes})
GROUP BY segment
