SELECT window_months, request_id, shop_id, item_id, is_cold,
       coalesce(item_category_common, 0) AS item_category_common,
       coalesce(item_category_code, 0) AS item_category_code,
       coalesce(city_code, 0) AS city_code,
       34 - month_num AS lag_months, coalesce(units, 0) AS cnt_lag, coalesce(log_price, 0) AS price_lag
FROM (SELECT *, unnest(range(34))::INT AS month_num FROM requests)
JOIN (VALUES (34), (12), (6)) AS windows(window_months) ON 34 - month_num < window_months
LEFT JOIN monthly USING (shop_id, item_id, month_num)
LEFT JOIN item_codes USING (item_id)
LEFT JOIN shop_codes USING (shop_id)
