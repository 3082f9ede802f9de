ip_address IN (SELECT ip_address FROM ip_blacklist)
