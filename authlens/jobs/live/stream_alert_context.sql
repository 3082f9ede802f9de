SELECT alert_id, alert_type, severity, created_at, log_id, username, ip_address, event_time
FROM alerts JOIN logins USING (log_id) LEFT JOIN user_accounts USING (user_id)
WHERE abs(date_diff('second', event_time, created_at)) <= 86400
