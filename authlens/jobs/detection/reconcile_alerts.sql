WITH compared AS (
    SELECT log_id, user_id,
           (SELECT count(*) FROM alerts a
            WHERE a.log_id = l.log_id AND alert_type = 'Brute Force Login Attempt') AS stored_alerts,
           log_id IN (SELECT log_id FROM ($replayed_failures) WHERE fires) AS fires
    FROM logins l
)
SELECT log_id, user_id, stored_alerts,
       CASE WHEN NOT fires THEN 'unsupported'
            WHEN stored_alerts = 0 THEN 'missed'
            ELSE 'confirmed' END AS verdict
FROM compared
WHERE fires OR stored_alerts > 0
