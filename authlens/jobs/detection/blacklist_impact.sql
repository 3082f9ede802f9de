SELECT ip_address,
       count(log_id) FILTER (NOT later) AS earlier_logins,
       count(*) FILTER (later AND status = 'failure') AS later_failures,
       count(*) FILTER (later AND status = 'success') AS later_successes,
       count(DISTINCT user_id) FILTER (later AND status = 'success') AS locked_out_users,
       max(event_time) AS last_seen
FROM (SELECT *, coalesce(event_time > date_added, false) AS later
      FROM ip_blacklist LEFT JOIN logins USING (ip_address))
GROUP BY ip_address
