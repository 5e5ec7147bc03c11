-- The conversions that no live upload delivered, as they were last sent.
SELECT
    click_id, conversion_name,
    strftime(conversion_time, '%Y-%m-%d %H:%M:%S+00:00') AS conversion_time,
    last(conversion_value ORDER BY sent_at, upload_id, conversion_value) AS conversion_value,
    last(conversion_currency ORDER BY sent_at, upload_id, conversion_value, conversion_currency) AS conversion_currency,
    count(DISTINCT upload_id) AS failed_uploads
FROM upload_log
WHERE run_mode = 'upload'
GROUP BY ALL
HAVING count(*) FILTER (status = 'uploaded') = 0
