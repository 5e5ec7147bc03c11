-- The age of each top-tier lead's last visit against the upload rules.
WITH aged AS (
    SELECT
        batch_id, fullvisitorid, last_visit_unixts,
        coalesce(lookback_days, 14) AS lookback_days,
        CASE WHEN last_visit_unixts BETWEEN 1 AND 253402300799
            THEN epoch(date_trunc('second', run_at))::BIGINT - last_visit_unixts
        END AS age_seconds
    FROM scored_leads LEFT JOIN ad_accounts USING (account_id)
    WHERE activation_tier = 'TIER_1_HIGH_INTENT'
)
SELECT
    *,
    CASE
        WHEN age_seconds IS NULL THEN 'invalid'
        WHEN age_seconds < 0 THEN 'future'
        WHEN age_seconds > lookback_days::HUGEINT * 86400 THEN 'expired'
        WHEN age_seconds > 86400 THEN 'stale'
        ELSE 'fresh'
    END AS time_status,
    time_status IN ('fresh', 'stale') AS eligible
FROM aged
