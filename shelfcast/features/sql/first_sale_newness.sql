SELECT shop_id, item_id, coalesce(min(date_block_num), 0) AS first_block, pow(1.5, first_block - 17) AS newness
FROM (SELECT * FROM pairs UNION SELECT shop_id, item_id FROM forecast_requests)
LEFT JOIN clean USING (shop_id, item_id)
GROUP BY shop_id, item_id
