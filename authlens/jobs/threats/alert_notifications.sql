WITH RECURSIVE taken AS (
    SELECT alert_id, user_id, alert_type, created_at,
           row_number() OVER (PARTITION BY user_id, alert_type ORDER BY created_at, alert_id) AS n,
           count(*) OVER (PARTITION BY user_id, alert_type ORDER BY epoch(created_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1800 FOLLOWING) AS covers_up_to
    FROM alerts JOIN logins USING (log_id)
    WHERE created_at IS NOT NULL
), notifying AS (
    SELECT * FROM taken WHERE n = 1
    UNION ALL
    SELECT t.* FROM notifying p
    JOIN taken t ON t.user_id = p.user_id AND t.alert_type = p.alert_type
                AND t.n = p.covers_up_to + 1
)
SELECT alert_id, user_id, alert_type, created_at, covers_up_to - n AS absorbed FROM notifying
