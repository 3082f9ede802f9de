WITH targets AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address) AS size
    FROM (SELECT DISTINCT ip_address, user_id FROM logins WHERE status = 'failure')
    QUALIFY size >= 3
)
SELECT a.ip_address AS ip_a, b.ip_address AS ip_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM targets a JOIN targets b ON a.user_id = b.user_id AND a.ip_address < b.ip_address
GROUP BY a.ip_address, b.ip_address, a.size, b.size
HAVING shared_users >= 3 AND similarity >= 0.5
