WITH mapping AS (
    SELECT log_id AS old_id, row_number() OVER (ORDER BY event_time, log_id) AS new_id FROM logins
)
SELECT 'logins' AS table_name, old_id AS row_id, new_id AS log_id FROM mapping
UNION ALL
SELECT 'alerts', alert_id, new_id FROM alerts LEFT JOIN mapping ON old_id = log_id
