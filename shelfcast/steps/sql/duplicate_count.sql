SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_log)) AS n_duplicate FROM raw_log
