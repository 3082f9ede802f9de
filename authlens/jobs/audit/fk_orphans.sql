WITH dangling (relation, missing_id) AS (
    SELECT 'logins.user_id', user_id FROM logins ANTI JOIN user_accounts USING (user_id)
    UNION ALL
    SELECT 'login_feed.user_id', user_id FROM login_feed ANTI JOIN user_accounts USING (user_id)
    UNION ALL SELECT 'alerts.log_id', log_id FROM alerts ANTI JOIN logins USING (log_id)
    UNION ALL SELECT 'alert_feed.log_id', log_id FROM alert_feed ANTI JOIN logins USING (log_id)
)
SELECT relation, missing_id, count(*) AS child_rows
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY relation, missing_id
