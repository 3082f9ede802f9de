WITH counted AS (
    SELECT event_time::DATE AS day, if(grouping(user_id) = 0, 'user', 'address') AS kind,
           user_id, ip_address, count(*) AS failures
    FROM logins WHERE status = 'failure'
    GROUP BY GROUPING SETS ((day, user_id), (day, ip_address))
)
SELECT day, kind,
       row_number() OVER (PARTITION BY day, kind ORDER BY failures DESC, user_id, ip_address)::INT
           AS position,
       coalesce(user_id::VARCHAR, ip_address) AS subject, failures,
       failures / sum(failures) OVER (PARTITION BY day, kind) AS share
FROM counted
QUALIFY position <= 10
