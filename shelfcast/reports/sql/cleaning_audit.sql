WITH judged AS (
    SELECT shop_id, CASE
        WHEN row_number() OVER (PARTITION BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day) > 1
            THEN 'duplicate'
        WHEN shop_id IS NULL OR item_id IS NULL THEN 'null_key'
        WHEN sale_day IS NULL THEN 'bad_date'
        WHEN sale_day NOT BETWEEN DATE '2013-01-01' AND DATE '2015-10-31' THEN 'outside_calendar'
        WHEN item_price > 100000 THEN 'price_outlier'
        WHEN item_cnt_day > 1500 THEN 'quantity_outlier'
        WHEN item_cnt_day < 0 THEN 'zeroed'
        ELSE 'unchanged' END AS outcome
    FROM raw_log
)
SELECT shop_id, count(*) AS n_raw,
       count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
       count(*) FILTER (outcome = 'null_key') AS n_null_key,
       count(*) FILTER (outcome = 'bad_date') AS n_bad_date,
       count(*) FILTER (outcome = 'outside_calendar') AS n_outside_calendar,
       count(*) FILTER (outcome = 'price_outlier') AS n_price_outlier,
       count(*) FILTER (outcome = 'quantity_outlier') AS n_quantity_outlier,
       count(*) FILTER (outcome = 'zeroed') AS n_zeroed,
       count(*) FILTER (outcome = 'unchanged') AS n_unchanged
FROM judged
GROUP BY shop_id
