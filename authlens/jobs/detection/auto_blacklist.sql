SELECT ip_address, 'Repeated brute force attacks' AS reason, min(created_at) AS date_added
FROM (SELECT * FROM ($placed_alerts)
      QUALIFY count(*) OVER (PARTITION BY ip_address ORDER BY created_at
                             RANGE INTERVAL 1800 SECOND PRECEDING) >= 3)
GROUP BY ip_address
