SELECT user_id, event_time, status,
       count(*) OVER (PARTITION BY user_id ORDER BY epoch(event_time) RANGE 600 PRECEDING)
           AS rolling_fail_10min
FROM logins
