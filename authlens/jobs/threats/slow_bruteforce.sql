SELECT user_id, event_time::DATE AS day, count(*) AS failures,
       count(DISTINCT ip_address) AS addresses,
       min(event_time) AS first_failure, max(event_time) AS last_failure
FROM ($replayed_failures)
GROUP BY user_id, day
HAVING count(*) >= 10 AND NOT bool_or(fires)
