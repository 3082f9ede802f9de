WITH fired AS (
    SELECT *, lag(ingest_time, 2) OVER (PARTITION BY ip_address ORDER BY ingest_time, attempt_id)
              >= ingest_time - INTERVAL 1800 SECOND AS enough
    FROM ($arrival_firings)
)
SELECT attempt_id, user_id, ip_address, attempt_id IN (SELECT attempt_id FROM fired) AS alerted,
       attempt_id IN (SELECT first(attempt_id ORDER BY ingest_time, attempt_id)
                      FROM fired WHERE enough GROUP BY ip_address) AS lists_address
FROM ($accepted_attempts)
