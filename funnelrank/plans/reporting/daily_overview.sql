-- Tier sizes, newcomers and conversions of every run.
WITH history AS (${rolling_scores}),
top AS (SELECT as_of, fullvisitorid FROM history WHERE score_decile >= 9),
newcomers AS (SELECT * FROM top EXCEPT SELECT as_of + 1, fullvisitorid FROM top),
orders AS (
    SELECT
        segment AS as_of,
        sum(totals.transactions) AS in_window,
        sum(totals.transactions) FILTER (session_date = segment - 2) AS on_last_day
    FROM (${run_sessions})
    GROUP BY segment
)
SELECT
    as_of,
    count(*) FILTER (activation_tier = 'TIER_1_HIGH_INTENT') AS tier_1,
    count(*) FILTER (activation_tier = 'TIER_2_WARM') AS tier_2,
    count(*) FILTER (activation_tier = 'TIER_3_BROWSER') AS tier_3,
    count(*) FILTER (activation_tier = 'TIER_4_LOW_SIGNAL') AS tier_4,
    coalesce(max(arrivals), 0) AS new_tier_1,
    coalesce(max(in_window), 0)::BIGINT AS window_conversions,
    coalesce(max(on_last_day), 0)::BIGINT AS day_conversions,
    (window_conversions + tier_1) / nullif(window_conversions, 0) AS multiplier
FROM (${run_dates})
LEFT JOIN history USING (as_of)
LEFT JOIN (SELECT as_of, count(*) AS arrivals FROM newcomers GROUP BY as_of) USING (as_of)
LEFT JOIN orders USING (as_of)
GROUP BY as_of
