-- Every login with the size and the failures of its user's last 51 logins.
SELECT *, count(*) OVER recent AS size, count(*) FILTER (status = 'failure') OVER recent AS failed
FROM logins
WINDOW recent AS (PARTITION BY user_id ORDER BY event_time, log_id
                  ROWS BETWEEN 50 PRECEDING AND CURRENT ROW)
