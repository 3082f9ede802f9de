CASE WHEN user_id IS NULL THEN 'missing_user'
     WHEN user_id < 0 THEN 'negative_user'
     WHEN event_time IS NULL THEN 'missing_time'
     WHEN ip_address IS NULL THEN 'missing_address'
     WHEN length(ip_address) > 45 THEN 'long_address'
     WHEN status IS NULL THEN 'missing_status'
     WHEN lower(status) NOT IN ('success', 'failure') THEN 'bad_status' END
