-- The leads of every daily run, each run scored from scratch.
WITH segmented AS (${run_sessions})
SELECT segment AS as_of, fullvisitorid, raw_score, propensity_score, score_decile, activation_tier, last_visit_unixts
FROM (${segment_scores})
