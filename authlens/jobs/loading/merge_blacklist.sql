WITH winners AS (
    SELECT entry_id, lower(ip_address) AS address, reason, date_added
    FROM blacklist_feed
    WHERE length(ip_address) <= 45 AND coalesce(length(reason), 0) <= 255
      AND lower(ip_address) NOT IN (SELECT lower(ip_address) FROM ip_blacklist)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY date_added NULLS LAST, entry_id) = 1
)
SELECT *, false AS added FROM ip_blacklist
UNION ALL
SELECT (SELECT coalesce(max(ip_id), 0) FROM ip_blacklist) + row_number() OVER (ORDER BY entry_id),
       address, reason, date_added, true
FROM winners
