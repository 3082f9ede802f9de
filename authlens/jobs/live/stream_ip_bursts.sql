SELECT ip_address, time_bucket(INTERVAL 10 MINUTE, event_time) AS slot_start,
       count(*) AS failures, count(DISTINCT user_id) AS targeted_users
FROM ($accepted_attempts)
WHERE status = 'failure' AND event_time >= ingest_time - INTERVAL 600 SECOND
GROUP BY ip_address, slot_start
HAVING count(*) >= 5
