-- The features and intent level of every visitor in each segment of `segmented`.
SELECT f.*, if(f.completed_purchases > 0, 'CONVERTED', coalesce(s.activation_tier, 'UNSCORED')) AS intent_level
FROM (${segment_features}) AS f
LEFT JOIN (${segment_scores}) AS s ON f.segment = s.segment AND f.fullvisitorid IS NOT DISTINCT FROM s.fullvisitorid
