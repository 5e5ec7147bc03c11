-- Top-tier buyers and AUC of the three scores on April's holdout population.
WITH models AS (SELECT unnest(['full', 'export', 'slim']) AS model),
leads AS (
    SELECT
        unnest(['full', 'export', 'slim']) AS segment, fullvisitorid, bought,
        unnest([
            exact_score,
            list_reduce(points[1:3] || points[5:7], lambda a, b: a + b),
            8 * add_to_cart_events + 15 * checkout_initiations
        ]) AS exact_score
    FROM (${holdout_populations}) AS population
    WHERE population.segment = DATE '2017-04-01'
),
compared AS (
    SELECT
        *,
        sum((NOT bought)::INTEGER) OVER (PARTITION BY segment ORDER BY exact_score)
            - sum((NOT bought)::INTEGER) OVER (PARTITION BY segment, exact_score) / 2 AS non_buyers_beaten
    FROM (${segment_ranks})
)
SELECT
    model,
    count(segment) AS visitors,
    count(*) FILTER (bought) AS buyers,
    count(*) FILTER (bought AND score_decile >= 9) AS tier_1_buyers,
    sum(non_buyers_beaten) FILTER (bought) / nullif(buyers * (visitors - buyers), 0) AS auc
FROM models LEFT JOIN compared ON model = segment
GROUP BY model
