SELECT log_id,
       CASE WHEN log_hash IS NULL THEN 'missing'
            WHEN log_hash = $integrity_hash THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM logins
