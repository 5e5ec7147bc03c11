-- Unbroken runs of alerting checks; each ends at the first quiet check after it.
WITH checks(monitor, account_id, day, alert) AS MATERIALIZED (
    SELECT 'tier_share_alerts', account_id, as_of, alert FROM (${tier_share_alerts})
    UNION ALL SELECT 'tier_shrinkage_alerts', account_id, month_start, alert FROM (${tier_shrinkage_alerts})
    UNION ALL SELECT 'audience_volume_alerts', NULL, as_of, alert FROM (${audience_volume_alerts})
    UNION ALL SELECT 'weekly_holdout_backtest', NULL, cut_date, pause FROM (${weekly_holdout_backtest})
    UNION ALL SELECT 'delivery_failure_alerts', account_id, sent_at::DATE, bool_or(alert)
    FROM upload_log JOIN (${delivery_failure_alerts}) USING (upload_id)
    WHERE run_mode = 'upload'
    GROUP BY ALL
),
alerting AS (
    SELECT
        *,
        (
            SELECT min(day) FROM checks AS later
            WHERE later.monitor = c.monitor AND later.account_id IS NOT DISTINCT FROM c.account_id
                AND later.day > c.day AND later.alert IS NOT TRUE
        ) AS resolved_on
    FROM checks AS c
    WHERE alert
)
SELECT monitor, account_id, min(day) AS opened_on, max(day) AS last_alert_on, count(*) AS alerting_checks, resolved_on
FROM alerting
GROUP BY monitor, account_id, resolved_on
