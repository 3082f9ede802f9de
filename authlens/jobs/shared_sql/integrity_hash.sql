sha256(user_id || '|' || ip_address || '|' || strftime(event_time, '%Y-%m-%d %H:%M:%S')
       || '|' || status)
