SELECT ip_address, cnt FROM ($ranked_addresses) WHERE position = 1
