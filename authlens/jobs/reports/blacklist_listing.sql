SELECT * EXCLUDE (ip_id) FROM ip_blacklist
