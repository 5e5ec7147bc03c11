-- The score table over the sessions built from tag events.
WITH segmented AS (SELECT *, 0 AS segment FROM (${nested_event_sessions}))
${segment_score_table}
