WITH deleted AS (SELECT log_id FROM logins SEMI JOIN purge_requests USING (log_id))
SELECT 'logins' AS table_name, log_id AS row_id, log_id FROM logins ANTI JOIN deleted USING (log_id)
UNION ALL
SELECT 'alerts', alert_id, log_id FROM alerts ANTI JOIN deleted USING (log_id)
