SELECT (3 - grouping(day) - grouping(severity) - grouping(alert_type))::INT AS depth,
       day, severity, alert_type, count(*) AS alerts,
       count(DISTINCT user_id) AS affected_users, count(DISTINCT ip_address) AS addresses
FROM (SELECT *, created_at::DATE AS day FROM alerts LEFT JOIN logins USING (log_id))
GROUP BY ROLLUP (day, severity, alert_type)
