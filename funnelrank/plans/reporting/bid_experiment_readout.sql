-- The two arms of the bid experiment in each account.
WITH units AS (
    SELECT
        account_id, campaign_id, experiment_arm = 'on' AS treated,
        coalesce(sum(conversions), 0) AS orders, coalesce(sum(cost_micros), 0) / 1e6 AS cost
    FROM keyword_costs
    WHERE experiment_arm IN ('on', 'off')
    GROUP BY ALL
)
SELECT
    account_id,
    count(*) FILTER (treated) AS campaigns_on,
    count(*) FILTER (NOT treated) AS campaigns_off,
    coalesce(sum(orders) FILTER (treated), 0)::BIGINT AS conversions_on,
    coalesce(sum(orders) FILTER (NOT treated), 0)::BIGINT AS conversions_off,
    sum(cost) FILTER (treated) / nullif(conversions_on, 0) AS cpa_on,
    sum(cost) FILTER (NOT treated) / nullif(conversions_off, 0) AS cpa_off,
    conversions_on - conversions_off * nullif(campaigns_on, 0) / nullif(campaigns_off, 0) AS incremental_conversions,
    campaigns_on * sqrt(
        var_samp(orders) FILTER (treated) / campaigns_on + var_samp(orders) FILTER (NOT treated) / campaigns_off
    ) AS standard_error
FROM units
GROUP BY account_id
