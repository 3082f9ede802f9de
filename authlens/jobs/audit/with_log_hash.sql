SELECT * REPLACE ($integrity_hash AS log_hash) FROM logins
