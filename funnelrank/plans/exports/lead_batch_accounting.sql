-- What an export of the top tier would make of each batch's rows; of an aborted batch it would make nothing.
WITH batches AS (
    SELECT
        batch_id,
        count(*) AS input,
        count(*) FILTER (activation_tier = 'TIER_1_HIGH_INTENT' AND ${is_valid_lead}) AS valid_rows,
        count(*) FILTER (activation_tier IN ('TIER_2_WARM', 'TIER_3_BROWSER', 'TIER_4_LOW_SIGNAL')) AS lower_rows,
        count(*) FILTER (activation_tier <> 'TIER_1_HIGH_INTENT') > lower_rows AS aborted
    FROM scored_leads
    GROUP BY batch_id
)
SELECT
    batch_id, input,
    if(aborted, 0, valid_rows) AS transformed,
    if(aborted, 0, lower_rows) AS skipped,
    if(aborted, 0, input - valid_rows - lower_rows) AS failed,
    aborted
FROM batches
