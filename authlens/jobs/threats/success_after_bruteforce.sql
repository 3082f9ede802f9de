SELECT s.log_id, s.user_id, s.event_time, s.ip_address, count(*) AS prior_failures,
       count(*) FILTER (f.ip_address = s.ip_address) AS same_address_failures, s.familiar
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ip_address ORDER BY event_time, log_id) > 1
                    AS familiar
      FROM logins WHERE status = 'success') s
JOIN logins f ON f.user_id = s.user_id AND f.status = 'failure'
             AND f.event_time BETWEEN s.event_time - INTERVAL 600 SECOND AND s.event_time
             AND (f.event_time, f.log_id) < (s.event_time, s.log_id)
GROUP BY ALL
HAVING count(*) >= 5
