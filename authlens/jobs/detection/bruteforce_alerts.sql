SELECT log_id, user_id, ip_address, 'Brute Force Login Attempt' AS alert_type, 'high' AS severity,
       'Multiple failed logins detected for user_id=' || user_id AS description,
       event_time AS created_at
FROM ($replayed_failures)
WHERE fires
