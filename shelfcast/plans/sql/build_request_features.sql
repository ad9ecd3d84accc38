SELECT request_id, shop_id, item_id, is_cold, calendar.sale_month, units AS item_cnt_month, log_price,
       item_category_common, item_category_code, city_code
FROM (SELECT *, unnest(range(34))::INT AS month_num FROM requests)
JOIN calendar USING (month_num)
LEFT JOIN history USING (shop_id, item_id, month_num)
LEFT JOIN item_codes USING (item_id)
LEFT JOIN shop_codes USING (shop_id)
