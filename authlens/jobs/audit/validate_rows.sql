SELECT 'login_feed' AS feed, attempt_id AS row_id, $attempt_fault AS reject_reason FROM login_feed
UNION ALL
SELECT 'user_feed', signup_id,
       CASE WHEN username IS NULL THEN 'missing_username'
            WHEN length(username) > 50 THEN 'long_username'
            WHEN password_hash IS NULL THEN 'missing_password'
            WHEN length(password_hash) > 255 THEN 'long_password' END
FROM user_feed
UNION ALL
SELECT 'alert_feed', report_id,
       CASE WHEN alert_type IS NULL THEN 'missing_type'
            WHEN length(alert_type) > 50 THEN 'long_type'
            WHEN lower(severity) NOT IN ('low', 'medium', 'high') THEN 'bad_severity' END
FROM alert_feed
UNION ALL
SELECT 'blacklist_feed', entry_id,
       CASE WHEN ip_address IS NULL THEN 'missing_address'
            WHEN length(ip_address) > 45 THEN 'long_address'
            WHEN length(reason) > 255 THEN 'long_reason' END
FROM blacklist_feed
