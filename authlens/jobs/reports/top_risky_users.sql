SELECT user_id, fails FROM ($ranked_users) WHERE position = 1
