SELECT $daily_counts
FROM ($line_fields)
WHERE event_time IS NOT NULL AND status IN ('success', 'failure')
GROUP BY day
