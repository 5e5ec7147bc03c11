-- Moves between intent levels from each month to the next.
WITH segmented AS (${monthly_sessions}),
levels AS (SELECT segment, fullvisitorid, intent_level FROM (${segment_levels}) WHERE fullvisitorid IS NOT NULL),
moves AS (
    SELECT
        segment AS month_start,
        coalesce(earlier.intent_level, 'ABSENT') AS from_level,
        coalesce(later.intent_level, 'ABSENT') AS to_level,
        count(*) AS visitors
    FROM (SELECT * REPLACE ((segment + INTERVAL 1 MONTH)::DATE AS segment) FROM levels) AS earlier
    FULL JOIN levels AS later USING (segment, fullvisitorid)
    GROUP BY ALL
)
SELECT *, 100 * visitors / sum(visitors) OVER (PARTITION BY month_start, from_level) AS share_pct
FROM moves
WHERE month_start IN (SELECT segment FROM segmented)
    AND month_start - INTERVAL 1 MONTH IN (SELECT segment FROM segmented)
