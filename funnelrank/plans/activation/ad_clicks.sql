-- The distinct sightings of ad click ids among the tag events.
SELECT DISTINCT
    ([p.value.string_value FOR p IN event_params IF p.key = 'gclid'])[1] AS gclid,
    user_pseudo_id,
    event_timestamp AS clicked_at
FROM tag_events
WHERE gclid <> ''
