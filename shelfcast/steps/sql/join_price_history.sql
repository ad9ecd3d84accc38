SELECT request_id, shop_id, item_id, is_cold, COLUMNS('^price_') FROM request_features
