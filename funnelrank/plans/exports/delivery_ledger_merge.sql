-- One row per conversion that a live upload carried, with its first delivery.
SELECT * EXCLUDE (first_delivery), first_delivery.*
FROM (
    SELECT
        click_id, conversion_name, conversion_time,
        min(sent_at) AS first_sent_at,
        max(sent_at) AS last_sent_at,
        count(*) FILTER (status = 'uploaded') > 0 AS delivered,
        min({delivered_at: sent_at, delivered_upload_id: upload_id, delivered_value: conversion_value})
            FILTER (status = 'uploaded') AS first_delivery
    FROM upload_log
    WHERE run_mode = 'upload'
    GROUP BY ALL
)
