SELECT scan_time, user_id, count(*) AS failures, max(log_id) AS log_id
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) + to_minutes(unnest([0, 5, 10]))
                    AS scan_time
      FROM logins WHERE status = 'failure')
WHERE event_time BETWEEN scan_time - INTERVAL 600 SECOND AND scan_time
GROUP BY scan_time, user_id
HAVING count(*) >= 5
