WITH versions AS (
    SELECT event_time::DATE AS day, b.log_id IS NOT NULL AS sealed, s.log_id IS NOT NULL AS stored
    FROM login_backup b FULL JOIN logins s USING (log_id, user_id, event_time, ip_address, status)
)
SELECT day,
       CASE WHEN NOT bool_or(sealed) THEN 'unsealed'
            WHEN NOT bool_or(stored) THEN 'emptied'
            WHEN bool_and(sealed AND stored) THEN 'intact' ELSE 'altered' END AS verdict
FROM versions
GROUP BY day
