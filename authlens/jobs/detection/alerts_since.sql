SELECT * FROM alerts
WHERE alert_type = 'Brute Force Login Attempt' AND created_at >= TIMESTAMP '2025-03-28 23:30:00'
