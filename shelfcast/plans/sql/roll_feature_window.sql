SELECT shop_id, item_id, is_new, COLUMNS('_2014_1[12]$|_2015_')
FROM wide_history
JOIN (SELECT shop_id, item_id, min(month_num) = 33 AS is_new FROM clean GROUP BY ALL) USING (shop_id, item_id)
