SELECT panel, total, position, alert_id, alert_type, severity, created_at,
       ip_address, reason, date_added
FROM (SELECT 'total_logs' AS panel, count(*) AS total FROM logins
      UNION ALL BY NAME SELECT 'total_alerts' AS panel, count(*) AS total FROM alerts
      UNION ALL BY NAME SELECT 'recent_alerts' AS panel, * FROM ($newest_alerts)
      UNION ALL BY NAME SELECT 'blacklist' AS panel, * FROM ip_blacklist)
