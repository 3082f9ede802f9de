SELECT *, TIMESTAMP '2025-03-29' AS created_at FROM alert_feed
