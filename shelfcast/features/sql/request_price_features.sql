WITH priced AS (SELECT * FROM clean WHERE item_price > 0),
of_pair AS (
    SELECT shop_id, item_id, sale_month, avg(item_price) AS price FROM priced GROUP BY shop_id, item_id, sale_month
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY sale_month DESC) = 1
),
of_item AS (
    SELECT item_id, sale_month, avg(item_price) AS price FROM priced GROUP BY item_id, sale_month
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_month DESC) = 1
)
SELECT request_id,
       CASE WHEN of_pair.price > 0 THEN 'pair' WHEN of_item.price > 0 THEN 'item' ELSE 'none' END AS price_source,
       coalesce(of_pair.sale_month, of_item.sale_month) AS price_month,
       coalesce(of_pair.price, of_item.price) AS last_price,
       last_price / usual AS price_ratio
FROM forecast_requests
LEFT JOIN of_pair USING (shop_id, item_id)
LEFT JOIN of_item USING (item_id)
LEFT JOIN (SELECT item_id, avg(item_price) AS usual FROM priced GROUP BY ALL) USING (item_id)
