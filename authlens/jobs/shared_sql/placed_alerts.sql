-- The dated brute-force alerts with the user and address of their login.
SELECT alert_id, created_at, user_id, ip_address
FROM alerts JOIN logins USING (log_id)
WHERE alert_type = 'Brute Force Login Attempt' AND created_at IS NOT NULL
