WITH sales AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (sale_day IS NULL) AS bad_date,
           count(*) FILTER (sale_day NOT BETWEEN DATE '2013-01-01' AND DATE '2015-10-31') AS outside_calendar,
           count(*) FILTER (sale_day BETWEEN DATE '2013-01-01' AND DATE '2015-10-31'
                            AND datediff('month', DATE '2013-01-01', sale_day) <> date_block_num) AS block_mismatch,
           count(*) FILTER (shop_id IS NULL OR item_id IS NULL) AS null_key,
           count(shop_id) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)) AS unknown_shop,
           count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM item_catalog)) AS unknown_item,
           count(*) - count(item_price) AS missing_price,
           count(*) - count(item_cnt_day) AS missing_quantity,
           count(*) FILTER (item_price <= 0) AS price_not_positive
    FROM raw_log
),
requested AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)) AS unknown_shop,
           count(*) FILTER (item_id NOT IN (SELECT item_id FROM item_catalog)) AS unknown_item,
           count(*) - count(DISTINCT (shop_id, item_id)) AS repeated_pair
    FROM forecast_requests
),
items AS (
    SELECT count(*) AS n_rows, count(*) - count(item_category_name) AS no_category
    FROM item_catalog LEFT JOIN item_categories USING (item_category_id)
)
SELECT 'daily_sales' AS table_name, check_name, n_rows, n_failed
FROM sales UNPIVOT (n_failed FOR check_name IN (COLUMNS(* EXCLUDE (n_rows))))
UNION ALL
SELECT 'forecast_requests', check_name, n_rows, n_failed
FROM requested UNPIVOT (n_failed FOR check_name IN (unknown_shop, unknown_item, repeated_pair))
UNION ALL
SELECT 'item_catalog', 'no_category', n_rows, no_category FROM items
