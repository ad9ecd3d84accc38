SELECT month_num, sale_month, count(sale_day) AS n_lines
FROM calendar
LEFT JOIN (
    SELECT sale_day, strftime(sale_day, '%Y-%m') AS sale_month
    FROM raw_log
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND (item_price > 100000 OR item_cnt_day > 1500) IS NOT TRUE
) USING (sale_month)
GROUP BY ALL
