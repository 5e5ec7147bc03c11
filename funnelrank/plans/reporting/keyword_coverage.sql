-- Conversions and top-tier events per month and paid keyword.
WITH segmented AS (${monthly_sessions}),
paid AS (
    SELECT
        segment, fullvisitorid, totals, lower(trim(trafficsource.keyword, ' ')) AS keyword,
        row_number() OVER (PARTITION BY segment, fullvisitorid ORDER BY visitstarttime DESC NULLS LAST, keyword) AS age
    FROM segmented
    WHERE trafficsource.medium = 'cpc' AND keyword <> ''
)
SELECT
    segment AS month_start, keyword,
    count(*) AS sessions,
    coalesce(sum(totals.transactions), 0)::BIGINT AS conversions,
    count(*) FILTER (age = 1 AND score_decile >= 9) AS tier_1_events,
    conversions >= 30 AS native_ready,
    conversions + tier_1_events >= 30 AS enriched_ready
FROM paid LEFT JOIN (${segment_scores}) USING (segment, fullvisitorid)
GROUP BY segment, keyword
