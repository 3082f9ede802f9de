SELECT *, (SELECT coalesce(max(alert_id), 0) FROM alerts)
          + row_number() OVER (ORDER BY report_id) AS alert_id
FROM alert_feed
