SELECT log_id, username, ip_address, event_time, status, alert_type, severity,
       created_at AS alert_time
FROM logins JOIN user_accounts USING (user_id) LEFT JOIN alerts USING (log_id)
