SELECT request_id, shop_id, item_id, min(sale_day) AS first_sale_day, count(*) AS n_lines, sum(quantity) AS units
FROM requests JOIN clean_feed USING (shop_id, item_id)
WHERE is_cold AND quantity > 0
GROUP BY ALL
