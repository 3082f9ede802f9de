WITH RECURSIVE links AS (
    SELECT user_id, ip_address, count(*) AS alerts
    FROM alerts JOIN logins USING (log_id)
    WHERE alert_type = 'Brute Force Login Attempt'
    GROUP BY user_id, ip_address
), neighbours AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM links a JOIN links b USING (ip_address)
), reached (user_id, other) AS (
    SELECT one, other FROM neighbours
    UNION
    SELECT r.user_id, n.other FROM reached r JOIN neighbours n ON n.one = r.other
)
SELECT user_id, ip_address, alerts, campaign_id,
       count(DISTINCT user_id) OVER (PARTITION BY campaign_id) AS campaign_users,
       count(DISTINCT ip_address) OVER (PARTITION BY campaign_id) AS campaign_addresses
FROM links
JOIN (SELECT user_id, min(other) AS campaign_id FROM reached GROUP BY user_id) USING (user_id)
