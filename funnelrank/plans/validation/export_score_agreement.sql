-- Visitors and later buyers by their tier under the full and under the export score.
WITH segmented AS (${window_sessions}),
pairs AS (
    SELECT
        coalesce(a.fullvisitorid, b.fullvisitorid) AS fullvisitorid,
        coalesce(a.activation_tier, 'UNSCORED') AS table_tier,
        coalesce(b.activation_tier, 'UNSCORED') AS export_tier
    FROM (${segment_scores}) AS a
    FULL JOIN (${export_scores}) AS b ON a.fullvisitorid IS NOT DISTINCT FROM b.fullvisitorid
),
later AS (
    SELECT fullvisitorid, sum(totals.transactions) AS orders
    FROM web_sessions
    WHERE session_date > DATE '2017-04-30'
    GROUP BY fullvisitorid
)
SELECT table_tier, export_tier, count(*) AS visitors, count(*) FILTER (orders > 0) AS later_buyers
FROM pairs LEFT JOIN later USING (fullvisitorid)
GROUP BY ALL
