-- The leads of the default window with each cluster of visitor ids taken as one person.
WITH segmented AS (
    SELECT s.* REPLACE (coalesce(cluster_id, s.fullvisitorid) AS fullvisitorid), s.fullvisitorid AS original_id
    FROM (${window_sessions}) AS s LEFT JOIN (${identity_clusters}) AS c ON s.fullvisitorid = c.fullvisitorid
),
persons AS (SELECT fullvisitorid AS person_id, count(DISTINCT original_id) AS visitor_ids FROM segmented GROUP BY ALL)
SELECT
    person_id, visitor_ids, session_count, unique_products_viewed,
    raw_score, propensity_score, score_decile, activation_tier
FROM (${segment_scores}) JOIN persons ON fullvisitorid IS NOT DISTINCT FROM person_id
