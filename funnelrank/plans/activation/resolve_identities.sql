-- The latest click, or else the newest address, of each top-tier visit.
WITH visits AS (
    SELECT fullvisitorid, last_visit_unixts, last(gclid ORDER BY clicked_at, gclid) AS click
    FROM scored_leads
    LEFT JOIN (${ad_clicks})
        ON user_pseudo_id = fullvisitorid AND epoch(date_trunc('second', clicked_at)) <= last_visit_unixts
    WHERE activation_tier = 'TIER_1_HIGH_INTENT' AND fullvisitorid <> ''
        AND last_visit_unixts BETWEEN 1 AND 253402300799
    GROUP BY ALL
),
addresses AS (
    SELECT fullvisitorid, sha256(lower(trim(last(email ORDER BY updated_at NULLS FIRST, record_id), ' '))) AS address
    FROM crm_contacts
    WHERE contains(email, '@')
    GROUP BY fullvisitorid
)
SELECT
    fullvisitorid, last_visit_unixts,
    CASE WHEN click IS NOT NULL THEN 'click' WHEN address IS NOT NULL THEN 'email' ELSE 'none' END AS id_type,
    coalesce(click, address) AS identifier
FROM visits LEFT JOIN addresses USING (fullvisitorid)
