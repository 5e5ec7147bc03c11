-- Slim deciles and later purchases. Reads `around_cut`: session rows with a `segment` and the `days_after` its cut.
WITH segmented AS (SELECT * FROM around_cut WHERE days_after BETWEEN -20 AND -1),
leads AS (${slim_scores}),
later AS (
    SELECT segment, fullvisitorid, sum(totals.transactions) AS orders
    FROM around_cut
    WHERE days_after BETWEEN 0 AND 9
    GROUP BY ALL
)
SELECT segment, score_decile AS decile, coalesce(orders, 0) > 0 AS bought
FROM (${segment_ranks}) LEFT JOIN later USING (segment, fullvisitorid)
