-- The cart-and-checkout score of every visitor with hits, in each segment of `segmented`.
SELECT
    segment, fullvisitorid,
    sum(CASE hit.ecommerceaction.action_type WHEN '3' THEN 8 WHEN '5' THEN 15 ELSE 0 END)::DOUBLE AS exact_score,
    coalesce(sum(totals.transactions), 0) <> 0 AS has_bought
FROM (SELECT segment, fullvisitorid, totals, unnest(hits) AS hit FROM segmented)
GROUP BY ALL
