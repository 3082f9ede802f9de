SELECT user_id, ip_address, event_time, status, count(*) AS copies, min(log_id) AS first_log_id,
       max(log_id) AS last_log_id, count(DISTINCT log_hash) AS stored_hashes
FROM logins
GROUP BY ALL
HAVING count(*) > 1
