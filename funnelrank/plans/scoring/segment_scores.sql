-- The ranked leads of each segment of `segmented`, under the full score.
WITH leads AS (SELECT * FROM (${segment_features}) WHERE completed_purchases = 0 AND exact_score > 0)
${segment_ranks}
