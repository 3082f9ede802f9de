SELECT (SELECT coalesce(max(log_id), 0) FROM logins)
       + row_number() OVER (ORDER BY ingest_time, attempt_id) AS log_id,
       user_id, event_time, ip_address, status, 0::TINYINT AS processed,
       $integrity_hash AS log_hash
FROM ($accepted_attempts)
