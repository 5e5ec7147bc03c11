-- The failed share of every live upload.
SELECT
    upload_id,
    count(*) AS sent_rows,
    count(*) FILTER (status = 'uploaded') AS uploaded,
    count(*) FILTER (status = 'failed') AS failed,
    sent_rows - uploaded - failed AS unanswered,
    max(attempts) AS max_attempts,
    100 * failed / sent_rows AS failure_pct,
    20 * failed > sent_rows AS alert
FROM upload_log
WHERE run_mode = 'upload'
GROUP BY upload_id
