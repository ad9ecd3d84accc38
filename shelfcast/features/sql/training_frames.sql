SELECT window_months, shop_id, item_id, item_category_common, item_category_code, city_code,
       33 - month_num AS lag_months, units AS cnt_lag, log_price AS price_lag, label
FROM learnable
JOIN (VALUES (34), (12), (6)) AS windows(window_months) ON 33 - month_num BETWEEN 1 AND window_months - 1
JOIN (SELECT shop_id, item_id, units AS label FROM history WHERE month_num = 33) USING (shop_id, item_id)
LEFT JOIN item_codes USING (item_id)
LEFT JOIN shop_codes USING (shop_id)
