-- Each fit attempt of the feed once, cleaned.
SELECT DISTINCT attempt_id, ingest_time, user_id,
       date_trunc('second', event_time + INTERVAL 500 MILLISECOND) AS event_time,
       lower(ip_address) AS ip_address, lower(status) AS status
FROM login_feed
WHERE user_id IN (SELECT user_id FROM user_accounts)
  AND event_time IS NOT NULL
  AND length(ip_address) <= 45
  AND lower(status) IN ('success', 'failure')
