-- Every log line with its login, or with the first reason to reject it.
WITH names AS (
    SELECT lower(strip_accents(username)) AS name, min(user_id) AS user_id
    FROM user_accounts GROUP BY name
), judged AS (
    SELECT *,
           CASE WHEN username IS NULL THEN 'format'
                WHEN event_time IS NULL THEN 'time'
                WHEN length(ip_address) > 45 THEN 'address'
                WHEN status NOT IN ('success', 'failure') THEN 'status'
                WHEN user_id IS NULL THEN 'user' END AS reject_reason
    FROM ($line_fields) LEFT JOIN names ON name = lower(strip_accents(username))
)
SELECT j.line_id, j.line, ok.user_id, ok.event_time, ok.ip_address, ok.status, j.reject_reason
FROM judged j LEFT JOIN (SELECT * FROM judged WHERE reject_reason IS NULL) ok USING (line_id)
