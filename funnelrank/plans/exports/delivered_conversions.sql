-- The conversions that a live upload has delivered.
SELECT DISTINCT click_id, conversion_name, conversion_time
FROM upload_log
WHERE run_mode = 'upload' AND status = 'uploaded'
