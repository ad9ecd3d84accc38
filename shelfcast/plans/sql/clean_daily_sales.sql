SELECT sale_day, sale_month, date_block_num, shop_id, item_id, item_price, quantity AS item_cnt_day FROM clean
