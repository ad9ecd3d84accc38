SELECT CASE grouping(sale_month, city_code, item_category_common)
           WHEN 0 THEN 'month_city_group' WHEN 1 THEN 'month_city' WHEN 2 THEN 'month_group' WHEN 3 THEN 'month'
           ELSE 'total' END AS grain,
       sale_month, city_code, item_category_common, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       coalesce(sum(quantity), 0) AS units, coalesce(sum(item_price * quantity), 0) AS revenue
FROM (
    SELECT clean.*, coalesce(city_code, -1) AS city_code, coalesce(item_category_common, -1) AS item_category_common
    FROM clean LEFT JOIN item_codes USING (item_id) LEFT JOIN shop_codes USING (shop_id)
)
GROUP BY GROUPING SETS (
    (sale_month, city_code, item_category_common), (sale_month, city_code), (sale_month, item_category_common),
    (sale_month), ()
)
HAVING count(*) > 0
