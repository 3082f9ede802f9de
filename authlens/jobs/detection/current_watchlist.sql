SELECT 'user' AS kind, user_id::VARCHAR AS subject, count(*) AS hits, max(event_time) AS latest,
       count(*) >= 5 AS reached
FROM logins
WHERE status = 'failure' AND event_time >= TIMESTAMP '2025-03-28 23:50:00'
GROUP BY user_id
UNION ALL
SELECT 'address', ip_address, count(*), max(created_at), count(*) >= 3
FROM ($placed_alerts)
WHERE created_at >= TIMESTAMP '2025-03-28 23:30:00'
GROUP BY ip_address
