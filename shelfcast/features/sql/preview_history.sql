SELECT shop_id, item_id, COLUMNS('^cnt_') FROM wide_history ORDER BY shop_id, item_id LIMIT 5
