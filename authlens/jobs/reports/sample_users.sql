SELECT user_id, username, row_number() OVER (ORDER BY md5('0:' || user_id), user_id)::INT AS position
FROM user_accounts
QUALIFY position <= 10
