-- The features of every visitor in the default window.
WITH segmented AS (${window_sessions})
SELECT * EXCLUDE (segment, session_rows, signals, caps, weights, points, exact_score) FROM (${segment_features})
