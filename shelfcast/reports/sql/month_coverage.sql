SELECT sale_month, month_num, count(shop_id) AS n_rows, count(DISTINCT sale_day) AS n_days,
       count(DISTINCT shop_id) AS n_shops, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (shop_id, item_id)) FILTER (shop_id IS NOT NULL) AS n_pairs,
       count(DISTINCT (shop_id, item_id)) FILTER (month_num = first_month) AS new_pairs,
       coalesce(sum(quantity), 0) AS units
FROM calendar
LEFT JOIN (SELECT *, min(month_num) OVER (PARTITION BY shop_id, item_id) AS first_month FROM clean)
USING (sale_month, month_num)
GROUP BY sale_month, month_num
