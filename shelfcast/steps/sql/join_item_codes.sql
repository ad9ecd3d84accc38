SELECT request_id, shop_id, item_id, item_category_common, item_category_code
FROM forecast_requests LEFT JOIN item_codes USING (item_id)
