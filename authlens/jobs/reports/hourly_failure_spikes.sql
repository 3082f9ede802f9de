WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(event_time)), max(event_time),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM logins
), counted AS (
    SELECT hour_start, count(log_id) AS logins, count(*) FILTER (status = 'failure') AS failures
    FROM hours LEFT JOIN logins ON hour_start = date_trunc('hour', event_time)
    GROUP BY hour_start
), compared AS (
    SELECT *, CASE WHEN count(*) OVER earlier = 24 THEN sum(failures) OVER earlier END AS day_before
    FROM counted
    WINDOW earlier AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, logins, failures, day_before / 24 AS baseline,
       coalesce(failures >= 5 AND 48 * failures > 3 * day_before, false) AS is_spike
FROM compared
