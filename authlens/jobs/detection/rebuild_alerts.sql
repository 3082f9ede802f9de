SELECT row_number() OVER (ORDER BY created_at, log_id, severity = 'high') AS alert_id, *
FROM ($scan_findings
      UNION ALL
      SELECT log_id, 'Brute Force Login Attempt', 'high',
             'Multiple failed logins detected for user_id=' || user_id, event_time
      FROM ($replayed_failures) WHERE fires)
