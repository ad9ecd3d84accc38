SELECT sale_month, shop_id, item_id, avg_price FROM monthly
