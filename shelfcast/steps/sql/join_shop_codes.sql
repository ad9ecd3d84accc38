SELECT request_id, shop_id, item_id, city_code FROM forecast_requests LEFT JOIN shop_codes USING (shop_id)
