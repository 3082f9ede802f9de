$ranked_users
