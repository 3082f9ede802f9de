SELECT *, 0::TINYINT AS processed, $integrity_hash AS log_hash FROM ($accepted_attempts)
