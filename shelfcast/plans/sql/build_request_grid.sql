WITH active AS (SELECT * FROM clean WHERE month_num = 33 AND quantity > 0)
SELECT shop_id, item_id,
       (shop_id, item_id) IN (SELECT (shop_id, item_id) FROM forecast_requests) AS is_requested,
       (shop_id, item_id) IN (SELECT (shop_id, item_id) FROM pairs) AS has_history
FROM (SELECT DISTINCT month_num, shop_id FROM active)
JOIN (SELECT DISTINCT month_num, item_id FROM active) USING (month_num)
