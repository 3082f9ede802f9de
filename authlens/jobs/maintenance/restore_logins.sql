WITH compared AS (
    SELECT log_id, coalesce(b.user_id, s.user_id) AS user_id,
           coalesce(b.event_time, s.event_time) AS event_time,
           coalesce(b.ip_address, s.ip_address) AS ip_address,
           coalesce(b.status, s.status) AS status, s.log_hash,
           nullif(concat_ws(',', if(b.user_id != s.user_id, 'user_id', NULL),
                            if(b.event_time != s.event_time, 'event_time', NULL),
                            if(b.ip_address != s.ip_address, 'ip_address', NULL),
                            if(b.status != s.status, 'status', NULL)), '') AS changed_columns,
           CASE WHEN s.log_id IS NULL THEN 'reinserted'
                WHEN b.log_id IS NULL THEN 'unverified'
                WHEN changed_columns IS NULL THEN 'kept' ELSE 'reverted' END AS action
    FROM logins s
    FULL JOIN (SELECT * FROM login_backup SEMI JOIN user_accounts USING (user_id)) b USING (log_id)
)
SELECT log_id, user_id, event_time, ip_address, status,
       if(action IN ('reverted', 'reinserted'), $integrity_hash, log_hash) AS log_hash,
       action, changed_columns
FROM compared
