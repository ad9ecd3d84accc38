SELECT DISTINCT * EXCLUDE (sale_day) FROM raw_log
