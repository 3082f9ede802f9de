SELECT 'user_accounts' AS name, 'table' AS kind, count(*) AS row_count, 3 AS column_count
FROM user_accounts
UNION ALL SELECT 'logins', 'table', count(*), 7 FROM logins
UNION ALL SELECT 'alerts', 'table', count(*), 6 FROM alerts
UNION ALL SELECT 'ip_blacklist', 'table', count(*), 4 FROM ip_blacklist
UNION ALL SELECT 'vw_fail_trend', 'view', count(*), 4 FROM logins
UNION ALL SELECT 'vw_fail_spike', 'view', count(*), 5 FROM logins
UNION ALL SELECT 'vw_daily_stats', 'view', count(DISTINCT event_time::DATE), 5 FROM logins
UNION ALL SELECT 'vw_security_overview', 'view', count(*), 8 FROM ($overview)
