SELECT sale_date, count(*) AS n_lines, strftime(sale_day, '%Y-%m') AS sale_month FROM raw_log GROUP BY ALL
