WITH successes AS (
    SELECT *, lag(event_time) OVER earlier AS previous_time, lag(ip_address) OVER earlier AS previous_address
    FROM logins
    WHERE status = 'success'
    WINDOW earlier AS (PARTITION BY user_id ORDER BY event_time, log_id)
)
SELECT log_id, user_id, event_time, ip_address, previous_time, previous_address
FROM successes
WHERE previous_time <= event_time - INTERVAL 14 DAY
