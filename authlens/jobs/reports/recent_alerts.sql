$newest_alerts
