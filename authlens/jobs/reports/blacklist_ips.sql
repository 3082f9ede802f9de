SELECT DISTINCT ip_address FROM ip_blacklist
