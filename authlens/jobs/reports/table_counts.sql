SELECT total_logs, total_alerts, total_users FROM ($store_summary)
