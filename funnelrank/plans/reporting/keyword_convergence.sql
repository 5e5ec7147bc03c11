-- The days on which each keyword reaches 30 and 50 conversions in a month.
WITH running AS (
    SELECT *, sum(orders) OVER (PARTITION BY account_id, month_start, keyword ORDER BY report_date) AS so_far
    FROM (${keyword_days})
),
marked AS (
    SELECT
        *,
        min(report_date) FILTER (so_far >= 30) OVER whole_month AS reached_30_on,
        min(report_date) FILTER (so_far >= 50) OVER whole_month AS reached_50_on
    FROM running
    WINDOW whole_month AS (PARTITION BY account_id, month_start, keyword)
)
SELECT
    account_id, month_start, keyword, sum(orders)::BIGINT AS conversions, sum(cost)::BIGINT AS cost_micros,
    reached_30_on, reached_50_on,
    coalesce(sum(cost) FILTER (reached_30_on IS NULL OR report_date < reached_30_on), 0)::BIGINT AS blind_cost_micros
FROM marked
GROUP BY ALL
