SELECT sale_month, shop_id, item_id, n_rows, units AS item_cnt_month, avg_price, log_price FROM monthly
