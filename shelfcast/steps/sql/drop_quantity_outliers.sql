SELECT * EXCLUDE (sale_day) FROM raw_log WHERE (item_cnt_day > 1500) IS NOT TRUE
