WITH successes AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ip_address ORDER BY event_time, log_id) = 1
                  AS is_new
    FROM logins WHERE status = 'success'
)
SELECT log_id, user_id, event_time, ip_address,
       count(*) FILTER (is_new) OVER history - 1 AS known_addresses,
       lag(ip_address) OVER history AS previous_address,
       lag(event_time) OVER history AS previous_time
FROM successes
WINDOW history AS (PARTITION BY user_id ORDER BY event_time, log_id)
QUALIFY is_new AND known_addresses > 0
