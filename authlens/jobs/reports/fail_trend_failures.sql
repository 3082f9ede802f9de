SELECT log_id, user_id, event_time, status,
       count(*) FILTER (status = 'failure')
           OVER (PARTITION BY user_id ORDER BY epoch(event_time) RANGE 600 PRECEDING)
           AS user_failures_10min,
       count(*) FILTER (status = 'failure')
           OVER (PARTITION BY ip_address ORDER BY epoch(event_time) RANGE 600 PRECEDING)
           AS address_failures_10min
FROM logins
