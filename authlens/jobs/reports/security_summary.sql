$store_summary
