-- Every lead of the default window with score, decile and tier.
WITH segmented AS (${window_sessions})
${segment_score_table}
