WITH paused AS (
    SELECT *, coalesce(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                       < event_time - INTERVAL 600 SECOND, true) AS opens
    FROM logins
    WHERE status = 'failure'
), failures AS (
    SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS started_at
    FROM paused
), episodes AS (
    SELECT started_at, date_diff('second', started_at, min(a.created_at)) AS delay
    FROM failures f LEFT JOIN alerts a USING (log_id)
    GROUP BY user_id, started_at
    HAVING count(DISTINCT f.log_id) >= 5
)
SELECT started_at::DATE AS day, count(*) AS episodes, count(delay) AS alerted_episodes,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM episodes
GROUP BY day
