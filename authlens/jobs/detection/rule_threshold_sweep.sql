WITH grid AS (
    SELECT threshold, unnest([60, 600, 1800, 86400]) AS lookback_seconds
    FROM (SELECT unnest([3, 5, 10, 20]) AS threshold)
), labelled AS (
    SELECT *
    FROM logins LEFT JOIN (SELECT log_id, arg_max(is_attack, review_id) AS is_attack
                           FROM login_reviews WHERE is_attack IS NOT NULL GROUP BY log_id)
                USING (log_id)
), failures AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, log_id) AS n
    FROM labelled WHERE status = 'failure'
), spans AS (
    SELECT f.*, date_diff('second', e.event_time, f.event_time) AS span
    FROM (SELECT *, unnest([3, 5, 10, 20]) AS size FROM failures) f
    JOIN failures e ON e.user_id = f.user_id AND e.n = f.n - f.size + 1
)
SELECT threshold, lookback_seconds, count(log_id) AS alerts,
       count(DISTINCT user_id) AS alerted_users,
       count(*) FILTER (is_attack) AS true_alerts,
       count(*) FILTER (NOT is_attack) AS false_alerts,
       (SELECT count(*) FROM labelled WHERE is_attack) - count(*) FILTER (is_attack) AS missed
FROM grid LEFT JOIN spans ON size = threshold AND span <= lookback_seconds
GROUP BY threshold, lookback_seconds
