WITH failures AS (
    SELECT lower(username) AS name, event_time,
           lag(event_time, 4) OVER (PARTITION BY lower(username) ORDER BY event_time, line_id)
           >= event_time - INTERVAL 600 SECOND AS fires
    FROM ($line_fields)
    WHERE event_time IS NOT NULL AND status = 'failure'
)
SELECT name, count(*) AS failures, count(*) FILTER (fires) AS alerts,
       min(event_time) FILTER (fires) AS first_alert,
       name IN (SELECT lower(username) FROM user_accounts) AS known
FROM failures
GROUP BY name
