WITH raised AS ($cascade_alerts),
counted AS (
    SELECT ip_address, true AS is_login FROM logins
    UNION ALL SELECT ip_address, true FROM ($accepted_attempts)
    UNION ALL SELECT ip_address, false FROM alerts JOIN logins USING (log_id)
    UNION ALL SELECT ip_address, false FROM raised
), listed AS (
    SELECT ip_address, date_added FROM ip_blacklist
    UNION ALL SELECT ip_address, created_at FROM raised WHERE lists_address
)
SELECT ip_address, count(*) FILTER (is_login) AS logins, count(*) FILTER (NOT is_login) AS alerts,
       date_added
FROM counted LEFT JOIN listed USING (ip_address)
GROUP BY ip_address, date_added
