SELECT alert_id, alert_type, severity, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, alert_id DESC)::INT AS position
FROM alerts
QUALIFY position <= 10
