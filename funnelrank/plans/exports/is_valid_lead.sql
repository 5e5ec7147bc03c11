-- An expression: whether a lead has an id, a score from 0 to 100 and a usable visit time.
coalesce(
    fullvisitorid <> '' AND propensity_score BETWEEN 0 AND 100 AND last_visit_unixts BETWEEN 1 AND 253402300799, false
)
