WITH failures AS (
    SELECT *, (SELECT count(*) FROM alerts a WHERE a.log_id = l.log_id) AS raised,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                        + INTERVAL 600 SECOND AS after_pause
    FROM logins l
    WHERE status = 'failure'
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS failures,
       count(DISTINCT ip_address) AS addresses, sum(raised)::BIGINT AS alerts
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time)
                    AS episode
      FROM failures)
GROUP BY user_id, episode
HAVING count(*) >= 5
