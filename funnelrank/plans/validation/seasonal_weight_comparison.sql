-- Visitors and later buyers by their tier under the default and under the peak-season weights.
WITH segmented AS (${window_sessions}),
prospects AS (
    SELECT
        *,
        (
            SELECT list(s ORDER BY s.setting_id DESC)
            FROM (${signal_settings}) AS s
            WHERE applies_to = 'season' AND target_name = 'peak'
        ) AS overrides
    FROM (${segment_features})
    WHERE completed_purchases = 0
),
scored_twice AS (
    SELECT 'default' AS segment, fullvisitorid, exact_score FROM prospects
    UNION ALL
    SELECT 'peak', fullvisitorid, ${overridden_score} FROM prospects
),
leads AS (SELECT * FROM scored_twice WHERE exact_score > 0),
pairs AS (
    SELECT
        fullvisitorid,
        coalesce(max(activation_tier) FILTER (segment = 'default'), 'UNSCORED') AS default_tier,
        coalesce(max(activation_tier) FILTER (segment = 'peak'), 'UNSCORED') AS peak_tier
    FROM (${segment_ranks})
    GROUP BY fullvisitorid
),
later AS (
    SELECT fullvisitorid, sum(totals.transactions) AS orders
    FROM web_sessions
    WHERE session_date > DATE '2017-04-30'
    GROUP BY fullvisitorid
)
SELECT default_tier, peak_tier, count(*) AS visitors, count(*) FILTER (orders > 0) AS later_buyers
FROM pairs LEFT JOIN later USING (fullvisitorid)
GROUP BY ALL
