-- The export audience with its visit times as epoch seconds.
SELECT *, epoch(last_visit_timestamp)::BIGINT AS last_visit_unixts, propensity_score AS amount FROM (${export_audience})
