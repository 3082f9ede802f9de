WITH grid AS (
    SELECT (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS hour_of_day FROM range(168) cells(n)
)
SELECT weekday, hour_of_day, count(log_id) AS logins,
       count(*) FILTER (status = 'failure') AS failures, count(DISTINCT user_id) AS active_users,
       CASE WHEN count(log_id) > 0 THEN $failure_rate_percent END AS failure_rate_percent
FROM grid LEFT JOIN logins ON weekday = isodow(event_time) AND hour_of_day = hour(event_time)
GROUP BY weekday, hour_of_day
