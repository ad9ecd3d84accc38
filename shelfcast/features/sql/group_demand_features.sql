WITH placed AS (
    SELECT * FROM history LEFT JOIN item_catalog USING (item_id) LEFT JOIN shop_codes USING (shop_id)
    WHERE month_num = 33
)
SELECT request_id,
       (SELECT avg(units) FROM placed p WHERE p.item_id = r.item_id) AS item_mean,
       (SELECT avg(units) FROM placed p WHERE p.shop_id = r.shop_id) AS shop_mean,
       (SELECT avg(units) FROM placed p WHERE p.item_category_id = i.item_category_id) AS category_mean,
       (SELECT avg(units) FROM placed p WHERE p.shop_id = r.shop_id AND p.item_category_id = i.item_category_id)
           AS shop_category_mean,
       (SELECT avg(units) FROM placed p WHERE p.item_id = r.item_id AND p.city = s.city) AS city_item_mean
FROM forecast_requests r LEFT JOIN item_catalog i USING (item_id) LEFT JOIN shop_codes s USING (shop_id)
