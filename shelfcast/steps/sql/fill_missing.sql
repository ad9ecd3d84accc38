SELECT request_id, shop_id, item_id, is_cold, coalesce(COLUMNS('^cnt_|^price_|^item_category_|^city_'), 0)
FROM request_features
