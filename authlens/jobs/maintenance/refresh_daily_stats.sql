SELECT $daily_counts, count(*) FILTER (is_new) AS new_logins
FROM (SELECT event_time, status, false AS is_new FROM logins
      UNION ALL SELECT event_time, status, true FROM ($accepted_attempts))
GROUP BY day
