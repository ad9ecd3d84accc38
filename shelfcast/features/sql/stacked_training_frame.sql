SELECT sale_month AS label_month, shop_id, item_id,
       lag(units, 1) OVER in_time AS cnt_lag_1,
       lag(units, 2) OVER in_time AS cnt_lag_2,
       lag(units, 3) OVER in_time AS cnt_lag_3,
       lag(units, 4) OVER in_time AS cnt_lag_4,
       lag(units, 5) OVER in_time AS cnt_lag_5,
       lag(log_price, 1) OVER in_time AS price_lag_1,
       lag(log_price, 2) OVER in_time AS price_lag_2,
       lag(log_price, 3) OVER in_time AS price_lag_3,
       lag(log_price, 4) OVER in_time AS price_lag_4,
       lag(log_price, 5) OVER in_time AS price_lag_5,
       units AS label
FROM learnable
WINDOW in_time AS (PARTITION BY shop_id, item_id ORDER BY month_num)
QUALIFY month_num >= 5 AND sum(n_rows) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) > 0
