SELECT alert_id, log_id, alert_type, severity, created_at, user_id, ip_address, event_time
FROM alerts JOIN logins USING (log_id)
