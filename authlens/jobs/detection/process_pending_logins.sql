SELECT log_id,
       CASE WHEN log_id NOT IN (SELECT log_id FROM ($replayed_failures) WHERE fires) THEN 'quiet'
            WHEN log_id IN (SELECT log_id FROM alerts
                            WHERE alert_type = 'Brute Force Login Attempt') THEN 'known'
            ELSE 'alerted' END AS outcome,
       1::TINYINT AS processed
FROM logins
WHERE coalesce(logins.processed, 0) = 0
