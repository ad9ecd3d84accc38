SELECT * EXCLUDE (sale_day) FROM raw_log WHERE (item_price > 100000) IS NOT TRUE
