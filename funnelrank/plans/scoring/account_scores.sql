-- Each account's leads under its own settings, else its vertical's, else the defaults.
WITH segmented AS (SELECT * REPLACE (account_id AS segment) FROM (${window_sessions})),
chosen AS (
    SELECT segment, list(s ORDER BY s.applies_to = 'account' DESC, s.setting_id DESC) AS overrides
    FROM (SELECT DISTINCT segment FROM segmented)
    LEFT JOIN ad_accounts AS a ON a.account_id = segment
    JOIN (${signal_settings}) AS s
        ON (s.applies_to = 'account' AND s.account_id = segment)
        OR (s.applies_to = 'vertical' AND s.target_name = a.vertical)
    GROUP BY segment
),
rescored AS (
    SELECT * REPLACE (${overridden_score} AS exact_score) FROM (${segment_features}) LEFT JOIN chosen USING (segment)
),
leads AS (SELECT * FROM rescored WHERE completed_purchases = 0 AND exact_score > 0)
SELECT
    segment AS account_id, fullvisitorid, raw_score, propensity_score, score_decile, activation_tier, last_visit_unixts
FROM (${segment_ranks})
