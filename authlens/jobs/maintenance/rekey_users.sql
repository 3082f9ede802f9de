WITH applied AS (
    SELECT *
    FROM (SELECT DISTINCT old_user_id, new_user_id FROM user_id_changes
          WHERE old_user_id IS NOT NULL AND new_user_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY old_user_id) = 1
        AND count(*) OVER (PARTITION BY new_user_id) = 1
        AND old_user_id IN (SELECT user_id FROM user_accounts)
        AND new_user_id NOT IN (SELECT user_id FROM user_accounts)
)
SELECT log_id, coalesce(new_user_id, l.user_id) AS user_id, username,
       new_user_id IS NOT NULL AS changed, log_hash
FROM logins l
LEFT JOIN user_accounts u ON u.user_id = l.user_id
LEFT JOIN applied ON old_user_id = l.user_id
