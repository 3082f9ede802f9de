SELECT * EXCLUDE (total_users) FROM ($store_summary)
