SELECT attempt_id, count(*) AS deliveries, reject_reason
FROM (SELECT attempt_id,
             coalesce($attempt_fault, CASE WHEN username IS NULL THEN 'unknown_user' END)
                 AS reject_reason
      FROM login_feed LEFT JOIN user_accounts USING (user_id))
GROUP BY attempt_id, reject_reason
