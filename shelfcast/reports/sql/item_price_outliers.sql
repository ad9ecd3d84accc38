SELECT sale_day, shop_id, item_id, item_price, median_price,
       CASE WHEN item_price > 5 * median_price THEN 'high' ELSE 'low' END AS side
FROM clean
JOIN (SELECT item_id, median(item_price) AS median_price
      FROM clean WHERE item_price > 0 GROUP BY ALL HAVING count(*) >= 10)
USING (item_id)
WHERE item_price > 0 AND (item_price > 5 * median_price OR 5 * item_price < median_price)
