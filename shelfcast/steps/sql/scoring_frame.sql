WITH widest AS (
    SELECT request_id, shop_id, item_id, is_cold, item_category_common, item_category_code, city_code,
           cnt_2015_10 AS cnt_lag_1, cnt_2015_09 AS cnt_lag_2, cnt_2015_08 AS cnt_lag_3, cnt_2015_07 AS cnt_lag_4,
           cnt_2015_06 AS cnt_lag_5, cnt_2015_05 AS cnt_lag_6, cnt_2015_04 AS cnt_lag_7, cnt_2015_03 AS cnt_lag_8,
           cnt_2015_02 AS cnt_lag_9, cnt_2015_01 AS cnt_lag_10, cnt_2014_12 AS cnt_lag_11, cnt_2014_11 AS cnt_lag_12,
           cnt_2014_10 AS cnt_lag_13, cnt_2014_09 AS cnt_lag_14, cnt_2014_08 AS cnt_lag_15, cnt_2014_07 AS cnt_lag_16,
           cnt_2014_06 AS cnt_lag_17, cnt_2014_05 AS cnt_lag_18, cnt_2014_04 AS cnt_lag_19, cnt_2014_03 AS cnt_lag_20,
           cnt_2014_02 AS cnt_lag_21, cnt_2014_01 AS cnt_lag_22, cnt_2013_12 AS cnt_lag_23, cnt_2013_11 AS cnt_lag_24,
           cnt_2013_10 AS cnt_lag_25, cnt_2013_09 AS cnt_lag_26, cnt_2013_08 AS cnt_lag_27, cnt_2013_07 AS cnt_lag_28,
           cnt_2013_06 AS cnt_lag_29, cnt_2013_05 AS cnt_lag_30, cnt_2013_04 AS cnt_lag_31, cnt_2013_03 AS cnt_lag_32,
           cnt_2013_02 AS cnt_lag_33, price_2015_10 AS price_lag_1, price_2015_09 AS price_lag_2,
           price_2015_08 AS price_lag_3, price_2015_07 AS price_lag_4, price_2015_06 AS price_lag_5,
           price_2015_05 AS price_lag_6, price_2015_04 AS price_lag_7, price_2015_03 AS price_lag_8,
           price_2015_02 AS price_lag_9, price_2015_01 AS price_lag_10, price_2014_12 AS price_lag_11,
           price_2014_11 AS price_lag_12, price_2014_10 AS price_lag_13, price_2014_09 AS price_lag_14,
           price_2014_08 AS price_lag_15, price_2014_07 AS price_lag_16, price_2014_06 AS price_lag_17,
           price_2014_05 AS price_lag_18, price_2014_04 AS price_lag_19, price_2014_03 AS price_lag_20,
           price_2014_02 AS price_lag_21, price_2014_01 AS price_lag_22, price_2013_12 AS price_lag_23,
           price_2013_11 AS price_lag_24, price_2013_10 AS price_lag_25, price_2013_09 AS price_lag_26,
           price_2013_08 AS price_lag_27, price_2013_07 AS price_lag_28, price_2013_06 AS price_lag_29,
           price_2013_05 AS price_lag_30, price_2013_04 AS price_lag_31, price_2013_03 AS price_lag_32,
           price_2013_02 AS price_lag_33
    FROM (SELECT is_cold, coalesce(COLUMNS(* EXCLUDE (is_cold)), 0) FROM request_features)
)
SELECT 34 AS window_months, * FROM widest
UNION ALL BY NAME
SELECT 12 AS window_months, COLUMNS('[a-z]$|_lag_([1-9]|1[01])$') FROM widest
UNION ALL BY NAME
SELECT 6 AS window_months, COLUMNS('[a-z]$|_lag_[1-5]$') FROM widest
