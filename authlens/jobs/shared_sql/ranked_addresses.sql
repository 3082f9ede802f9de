SELECT ip_address, count(*) AS cnt,
       row_number() OVER (ORDER BY count(*) DESC, ip_address) AS position
FROM logins WHERE status = 'failure' GROUP BY ip_address
