SELECT DISTINCT attempt_id, lower(f.ip_address) AS ip_address,
       CASE WHEN f.ip_address IS NULL THEN 'unknown'
            WHEN ip_id IS NULL THEN 'allow'
            ELSE 'block' END AS decision,
       reason
FROM login_feed f
LEFT JOIN ip_blacklist b ON b.ip_address = lower(f.ip_address)
                        AND coalesce(date_added, '-infinity') < ingest_time
