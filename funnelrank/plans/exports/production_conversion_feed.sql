-- The outcome of every audience member in a run at 04:00 on May 1.
WITH audience AS (SELECT *, ${is_valid_lead} AS is_valid FROM (${audience_leads})),
valid_leads AS (SELECT * FROM audience WHERE is_valid),
latest AS (
    SELECT fullvisitorid, last(gclid ORDER BY clicked_at, gclid) AS gclid
    FROM valid_leads JOIN (${ad_clicks}) ON user_pseudo_id = fullvisitorid
    WHERE date_trunc('second', clicked_at) <= last_visit_timestamp
    GROUP BY fullvisitorid
),
checked AS (
    SELECT
        *,
        CASE
            WHEN NOT is_valid THEN 'invalid'
            WHEN fullvisitorid IN (
                SELECT fullvisitorid FROM native_conversions WHERE strftime(conversion_time, '%Y-%m') = '2017-04'
            ) THEN 'converted'
            WHEN last_visit_timestamp > TIMESTAMP '2017-05-01 04:00:00' THEN 'future'
            WHEN last_visit_timestamp < TIMESTAMP '2017-05-01 04:00:00' - INTERVAL 14 DAY THEN 'expired'
            WHEN gclid IS NULL THEN 'no_click'
            WHEN EXISTS (
                SELECT * FROM (${delivered_conversions})
                WHERE click_id = gclid AND conversion_time = last_visit_timestamp
                    AND conversion_name = 'Predictive Lead Score - Tier 1'
            ) THEN 'duplicate'
        END AS held_back
    FROM audience LEFT JOIN latest USING (fullvisitorid)
),
decided AS (
    SELECT
        fullvisitorid, gclid,
        row_number() OVER (PARTITION BY held_back, gclid, last_visit_unixts ORDER BY fullvisitorid) AS claim,
        coalesce(held_back, if(claim = 1, 'send', 'duplicate')) AS outcome
    FROM checked
)
SELECT d.fullvisitorid, outcome, gclid AS click_id, conversion_time, conversion_value
FROM decided AS d LEFT JOIN (${conversion_cells}) AS cells ON d.fullvisitorid = cells.fullvisitorid AND outcome = 'send'
