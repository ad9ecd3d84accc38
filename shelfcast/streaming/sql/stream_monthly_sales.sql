SELECT sale_month, shop_id, item_id, count(*) AS n_rows, coalesce(sum(quantity), 0) AS item_cnt_month,
       avg(item_price) AS avg_price, CASE WHEN avg_price > 0 THEN log2(avg_price) ELSE 0 END AS log_price
FROM clean_feed
GROUP BY sale_month, shop_id, item_id
