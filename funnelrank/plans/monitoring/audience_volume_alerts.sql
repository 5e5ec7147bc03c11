-- Each run's top tier against the median of the seven runs before it.
WITH counts AS (
    SELECT as_of, count(*) FILTER (score_decile >= 9) AS tier_1_count
    FROM (${run_dates}) LEFT JOIN (${rolling_scores}) USING (as_of)
    GROUP BY as_of
)
SELECT
    *,
    median(tier_1_count::DOUBLE) OVER (ORDER BY as_of ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_median,
    coalesce(10 * abs(tier_1_count - trailing_median) > 3 * trailing_median, false) AS alert
FROM counts
