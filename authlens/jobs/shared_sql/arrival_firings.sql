-- The accepted failures that fire the brute-force rule on arrival, with no earlier history.
WITH failures AS (SELECT * FROM ($accepted_attempts) WHERE status = 'failure')
SELECT f.*
FROM failures f
WHERE (SELECT count(*) FROM failures e
       WHERE e.user_id = f.user_id
         AND (e.ingest_time, e.attempt_id) <= (f.ingest_time, f.attempt_id)
         AND e.event_time >= f.ingest_time - INTERVAL 600 SECOND) >= 5
