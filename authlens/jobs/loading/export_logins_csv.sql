SELECT * EXCLUDE (processed, log_hash) FROM logins
