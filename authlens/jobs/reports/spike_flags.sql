SELECT log_id, user_id, event_time, size AS recent_logins, failed / size AS recent_rate,
       failures / total AS overall_rate
FROM ($recent_history)
JOIN (SELECT user_id, count(*) AS total, count(*) FILTER (status = 'failure') AS failures
      FROM logins GROUP BY user_id) USING (user_id)
WHERE size >= 10 AND 2 * failed * total > 3 * failures * size
