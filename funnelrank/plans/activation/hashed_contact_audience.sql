-- The hashed contacts of the export audience.
SELECT contact_type, sha256(contact) AS contact_hash, count(*) AS visitors, max(propensity_score) AS propensity_score
FROM (${contact_points}) JOIN (${export_audience}) USING (fullvisitorid)
GROUP BY ALL
