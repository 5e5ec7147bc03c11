-- The percentile rank of every lead.
WITH segmented AS (${window_sessions})
SELECT fullvisitorid, raw_score, percent_rank() OVER (ORDER BY exact_score) AS percentile_rank FROM (${segment_scores})
