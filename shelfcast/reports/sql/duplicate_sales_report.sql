SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day, count(*) - 1 AS surplus
FROM raw_log
GROUP BY ALL
HAVING count(*) > 1
