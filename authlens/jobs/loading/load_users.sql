WITH requests AS (
    SELECT *, lower(strip_accents(username)) AS name,
           coalesce(length(username) <= 50 AND length(password_hash) <= 255, false) AS valid
    FROM user_feed
), judged AS (
    SELECT signup_id, username,
           CASE WHEN NOT valid THEN 'invalid'
                WHEN name IN (SELECT lower(strip_accents(username)) FROM user_accounts)
                    THEN 'exists'
                WHEN signup_id > min(signup_id) OVER (PARTITION BY name, valid) THEN 'duplicate'
                ELSE 'added' END AS outcome
    FROM requests
)
SELECT *,
       CASE WHEN outcome = 'added'
            THEN (SELECT coalesce(max(user_id), 0) FROM user_accounts)
                 + row_number() OVER (PARTITION BY outcome ORDER BY signup_id) END AS user_id
FROM judged
