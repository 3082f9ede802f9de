SELECT (SELECT coalesce(max(alert_id), 0) FROM alerts)
       + row_number() OVER (ORDER BY log_id) AS alert_id, *
FROM ($scan_findings)
