SELECT shop_id, item_id, COLUMNS('^price_') FROM wide_history
