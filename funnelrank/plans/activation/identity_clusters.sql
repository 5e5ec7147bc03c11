-- Spreads each id along shared contacts to all greater ids it can reach; the smallest to arrive names the cluster.
WITH RECURSIVE spokes AS (
    SELECT fullvisitorid AS holder, min(fullvisitorid) OVER (PARTITION BY contact) AS hub FROM (${contact_points})
),
links(here, there) AS (SELECT holder, hub FROM spokes UNION ALL SELECT hub, holder FROM spokes),
reached(fullvisitorid, origin) AS (
    SELECT fullvisitorid, fullvisitorid FROM crm_contacts WHERE fullvisitorid <> ''
    UNION
    SELECT there, origin FROM reached JOIN links ON here = fullvisitorid WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT fullvisitorid, min(origin) AS cluster_id FROM reached GROUP BY fullvisitorid)
