SELECT b.ip_address, b.reason, b.date_added,
       max(l.event_time) FILTER (l.status = 'failure') AS last_failure,
       count(*) FILTER (l.status = 'success' AND l.event_time >= TIMESTAMP '2025-03-15') AS recent_successes
FROM ip_blacklist b LEFT JOIN logins l USING (ip_address)
WHERE b.date_added IS NULL OR b.date_added < TIMESTAMP '2025-03-15'
GROUP BY b.ip_address, b.reason, b.date_added
HAVING last_failure IS NULL OR last_failure < TIMESTAMP '2025-03-15'
