WITH keyed (check_name, compared, spelling, stored) AS (
    SELECT 'attempt_id', attempt_id::VARCHAR, attempt_id::VARCHAR, false FROM login_feed
    UNION ALL SELECT 'username', lower(strip_accents(username)), username, true FROM user_accounts
    UNION ALL SELECT 'username', lower(strip_accents(username)), username, false FROM user_feed
    UNION ALL SELECT 'ip_address', lower(ip_address), ip_address, true FROM ip_blacklist
    UNION ALL SELECT 'ip_address', lower(ip_address), ip_address, false FROM blacklist_feed
)
SELECT check_name, min(spelling) AS key_value, count(*) FILTER (stored) AS stored_rows,
       count(*) FILTER (NOT stored) AS feed_rows
FROM keyed
WHERE compared IS NOT NULL
GROUP BY check_name, compared
HAVING count(*) > 1
