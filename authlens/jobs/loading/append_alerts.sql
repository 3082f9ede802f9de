WITH checked AS (
    SELECT *, coalesce(length(alert_type) <= 50, false)
              AND coalesce(lower(severity), 'low') IN ('low', 'medium', 'high') AS valid
    FROM alert_feed
), judged AS (
    SELECT report_id, severity,
           CASE WHEN NOT valid THEN 'invalid'
                WHEN log_id IS NULL THEN 'added'
                WHEN log_id NOT IN (SELECT log_id FROM logins) THEN 'orphan'
                WHEN EXISTS (FROM alerts a WHERE a.log_id = c.log_id AND a.alert_type = c.alert_type)
                     OR report_id > min(report_id) OVER (PARTITION BY log_id, alert_type, valid)
                    THEN 'duplicate'
                ELSE 'added' END AS outcome
    FROM checked c
)
SELECT report_id, outcome,
       (SELECT coalesce(max(alert_id), 0) FROM alerts)
       + row_number() OVER (ORDER BY report_id) AS alert_id,
       lower(severity) AS severity, TIMESTAMP '2025-03-29' AS created_at
FROM judged WHERE outcome = 'added'
UNION ALL SELECT report_id, outcome, NULL, NULL, NULL FROM judged WHERE outcome <> 'added'
