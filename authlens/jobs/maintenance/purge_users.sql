SELECT user_id, n AS logins,
       CASE WHEN NOT known THEN 'unknown' WHEN n > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       known AND n > 0 AS still_present
FROM (SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM user_accounts) AS known,
             (SELECT count(*) FROM logins l WHERE l.user_id = r.user_id) AS n
      FROM purge_requests r
      WHERE user_id IS NOT NULL)
