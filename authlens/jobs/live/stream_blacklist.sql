SELECT ip_address, first(alert_id ORDER BY created_at, alert_id) AS alert_id,
       'Repeated brute force attacks' AS reason, min(created_at) AS date_added
FROM (SELECT * FROM ($placed_alerts)
      QUALIFY lag(created_at, 2) OVER (PARTITION BY ip_address ORDER BY created_at, alert_id)
              >= created_at - INTERVAL 1800 SECOND)
WHERE NOT $is_listed
GROUP BY ip_address
