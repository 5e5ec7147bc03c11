-- What changes between the runs of May 1 and May 2.
WITH segmented AS (SELECT * FROM (${run_sessions}) WHERE segment IN (DATE '2017-05-01', DATE '2017-05-02')),
runs AS (${segment_scores})
SELECT
    coalesce(a.fullvisitorid, b.fullvisitorid) AS fullvisitorid,
    CASE
        WHEN a.segment IS NULL THEN 'insert'
        WHEN b.segment IS NULL THEN 'delete'
        WHEN a.activation_tier <> b.activation_tier THEN 'retier'
        WHEN a.propensity_score IS DISTINCT FROM b.propensity_score THEN 'rescore'
        ELSE 'same'
    END AS change_type,
    a.propensity_score AS old_score, a.activation_tier AS old_tier,
    b.propensity_score AS new_score, b.activation_tier AS new_tier
FROM (SELECT * FROM runs WHERE segment = DATE '2017-05-01') AS a
FULL JOIN (SELECT * FROM runs WHERE segment = DATE '2017-05-02') AS b
    ON a.fullvisitorid IS NOT DISTINCT FROM b.fullvisitorid
