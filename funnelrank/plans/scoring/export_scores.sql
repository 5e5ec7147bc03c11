-- The ranked leads of each segment of `segmented` under the export score, which leaves out the fourth signal.
WITH rescored AS (
    SELECT * REPLACE (list_reduce(points[1:3] || points[5:7], lambda a, b: a + b) AS exact_score)
    FROM (${segment_features})
),
leads AS (SELECT * FROM rescored WHERE total_transactions = 0 AND exact_score > 0)
${segment_ranks}
