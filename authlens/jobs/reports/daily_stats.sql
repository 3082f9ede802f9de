SELECT $daily_counts FROM logins GROUP BY day
