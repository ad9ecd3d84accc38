SELECT sale_month, shop_id, item_id, log_price FROM monthly
