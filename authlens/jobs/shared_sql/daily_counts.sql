event_time::DATE AS day, count(*) AS total_logins,
count(*) FILTER (status = 'failure') AS failures,
count(*) FILTER (status = 'success') AS successes,
$failure_rate_percent AS failure_rate_percent
