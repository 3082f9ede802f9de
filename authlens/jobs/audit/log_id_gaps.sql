SELECT lag(log_id) OVER ids AS after_log_id, log_id AS before_log_id,
       log_id - lag(log_id) OVER ids - 1 AS missing,
       lag(event_time) OVER ids AS after_time, event_time AS before_time
FROM logins
WINDOW ids AS (ORDER BY log_id)
QUALIFY missing > 0
