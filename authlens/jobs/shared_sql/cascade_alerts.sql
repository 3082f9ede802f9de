-- The alerts that the feed raises on top of the stored tables, and whether each lists its address.
WITH failures AS (
    SELECT * FROM ($accepted_attempts) WHERE status = 'failure'
), raised AS (
    SELECT attempt_id, user_id, ip_address, ingest_time AS created_at
    FROM failures f
    WHERE (SELECT count(*) FROM failures e
           WHERE e.user_id = f.user_id
             AND (e.ingest_time, e.attempt_id) <= (f.ingest_time, f.attempt_id)
             AND e.event_time >= f.ingest_time - INTERVAL 600 SECOND)
        + (SELECT count(*) FROM logins e
           WHERE e.user_id = f.user_id AND e.status = 'failure'
             AND e.event_time >= f.ingest_time - INTERVAL 600 SECOND) >= 5
), counted AS (
    SELECT *,
           (SELECT count(*) FROM raised e
            WHERE e.ip_address = r.ip_address
              AND (e.created_at, e.attempt_id) <= (r.created_at, r.attempt_id)
              AND e.created_at >= r.created_at - INTERVAL 1800 SECOND)
         + (SELECT count(*) FROM ($placed_alerts) e
            WHERE e.ip_address = r.ip_address
              AND e.created_at >= r.created_at - INTERVAL 1800 SECOND) >= 3 AS enough
    FROM raised r
)
SELECT * EXCLUDE (enough),
       enough AND NOT $is_listed
       AND row_number() OVER (PARTITION BY ip_address, enough ORDER BY created_at, attempt_id) = 1
           AS lists_address
FROM counted
