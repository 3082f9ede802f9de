$cascade_alerts
