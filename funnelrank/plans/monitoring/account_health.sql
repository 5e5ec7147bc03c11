-- April's shard coverage, holdout gate and uploads, per account.
WITH gaps AS (
    SELECT account_id, count(*) FILTER (missing) AS missing_days, sum(late_rows)::BIGINT AS late_rows
    FROM (${partition_coverage})
    WHERE month(session_date) = 4
    GROUP BY account_id
),
uploads AS (
    SELECT
        account_id, upload_id,
        20 * count(*) FILTER (status = 'failed') > count(*) AS alert,
        max(sent_at) FILTER (status = 'uploaded') AS succeeded_at
    FROM upload_log
    WHERE run_mode = 'upload' AND strftime(sent_at, '%Y-%m') = '2017-04'
    GROUP BY account_id, upload_id
)
SELECT
    account_id, missing_days, late_rows, lift, pause,
    count(upload_id) AS live_uploads,
    count(*) FILTER (alert) AS failing_uploads,
    max(succeeded_at) AS last_success_at
FROM gaps LEFT JOIN (${holdout_lift_gate}) USING (account_id) LEFT JOIN uploads USING (account_id)
GROUP BY ALL
