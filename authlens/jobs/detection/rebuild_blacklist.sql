SELECT row_number() OVER (ORDER BY min(event_time), ip_address) AS ip_id, ip_address,
       'Repeated brute force attacks' AS reason, min(event_time) AS date_added
FROM (SELECT * FROM ($replayed_failures) WHERE fires
      QUALIFY count(*) OVER (PARTITION BY ip_address ORDER BY event_time
                             RANGE INTERVAL 1800 SECOND PRECEDING) >= 3)
GROUP BY ip_address
