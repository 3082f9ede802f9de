-- The alerts of one scan at the time of the snapshot.
SELECT max(log_id) AS log_id, 'Brute Force (Scan)' AS alert_type, 'medium' AS severity,
       'User ' || user_id || ' has multiple failed attempts' AS description,
       TIMESTAMP '2025-03-29' AS created_at
FROM logins
WHERE status = 'failure' AND event_time >= TIMESTAMP '2025-03-28 23:50:00'
GROUP BY user_id
HAVING count(*) >= 5
