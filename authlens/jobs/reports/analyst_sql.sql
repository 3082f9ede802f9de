SELECT username, alert_type, count(*) AS alerts, count(DISTINCT ip_address) AS addresses,
       max(created_at) AS last_alert
FROM alerts JOIN logins USING (log_id) JOIN user_accounts USING (user_id)
WHERE severity = 'high'
GROUP BY username, alert_type
