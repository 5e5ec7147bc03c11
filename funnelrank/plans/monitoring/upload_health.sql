-- Last success and delivery latency per account.
WITH latencies AS (
    SELECT
        account_id, max(sent_at) AS last_sent_at, (epoch_us(min(sent_at)) - epoch_us(conversion_time)) / 36e8 AS waited
    FROM upload_log
    WHERE run_mode = 'upload' AND status = 'uploaded'
    GROUP BY account_id, click_id, conversion_name, conversion_time
)
SELECT
    account_id,
    count(waited) AS delivered,
    count(*) FILTER (waited <= 24) AS within_24h,
    max(last_sent_at) AS last_success_at,
    quantile_cont(waited, 0.5) AS median_latency_hours,
    quantile_cont(waited, 0.95) AS p95_latency_hours
FROM (SELECT account_id FROM ad_accounts UNION SELECT account_id FROM upload_log) LEFT JOIN latencies USING (account_id)
GROUP BY account_id
