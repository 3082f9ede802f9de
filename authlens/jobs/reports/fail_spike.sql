SELECT user_id, event_time, status, size AS fail_count_window,
       ((20000 * failed + size) // (2 * size)) / 10000 AS avg_fail_rate
FROM ($recent_history)
