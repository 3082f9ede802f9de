SELECT (SELECT count(*) FROM logins) AS total_logs,
       (SELECT count(*) FROM alerts) AS total_alerts,
       (SELECT count(*) FROM user_accounts) AS total_users,
       coalesce((SELECT 'User ' || user_id FROM ($ranked_users) WHERE position = 1), 'N/A')
           AS top_user,
       coalesce((SELECT ip_address FROM ($ranked_addresses) WHERE position = 1), 'N/A') AS top_ip
