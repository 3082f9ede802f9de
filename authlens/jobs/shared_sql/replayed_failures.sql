-- Every stored failure, and whether it fires the brute-force rule in event time.
SELECT *,
       coalesce(lag(event_time, 4) OVER (PARTITION BY user_id ORDER BY event_time, log_id)
                >= event_time - INTERVAL 600 SECOND, false) AS fires
FROM logins
WHERE status = 'failure'
