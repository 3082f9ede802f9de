SELECT * FROM logins WHERE status = 'failure' AND event_time >= TIMESTAMP '2025-03-28 23:50:00'
