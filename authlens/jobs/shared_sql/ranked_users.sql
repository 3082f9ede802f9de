SELECT user_id, count(*) AS fails, row_number() OVER (ORDER BY count(*) DESC, user_id) AS position
FROM logins WHERE status = 'failure' GROUP BY user_id
