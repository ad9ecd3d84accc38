SELECT request_id, shop_id, item_id, pow(1.5, coalesce(min(date_block_num), 0)::DOUBLE - 17) AS newness
FROM forecast_requests LEFT JOIN clean USING (shop_id, item_id)
GROUP BY request_id, shop_id, item_id
