SELECT attempt_id, user_id, ingest_time, event_time,
       attempt_id IN (SELECT attempt_id FROM ($arrival_firings)) AS on_arrival,
       coalesce(lag(event_time, 4) OVER (PARTITION BY user_id ORDER BY event_time, attempt_id)
                >= event_time - INTERVAL 600 SECOND, false) AS on_event
FROM ($accepted_attempts)
WHERE status = 'failure'
QUALIFY on_arrival OR on_event
