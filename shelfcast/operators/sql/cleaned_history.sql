-- The cleaned lines, the monthly history and the codes that the other statements build on.
WITH sent AS (
    SELECT sale_date, date_block_num, shop_id, item_id, received_at,
           CASE WHEN NOT isnan(item_price) THEN item_price END AS item_price,
           CASE WHEN NOT isnan(item_cnt_day) THEN item_cnt_day END AS item_cnt_day,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND sale_date NOT LIKE '%0000'
                THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS sale_day
    FROM (SELECT * FROM daily_sales UNION ALL BY NAME SELECT * FROM sales_feed)
),
raw_log AS (SELECT * EXCLUDE (received_at) FROM sent WHERE received_at IS NULL),
valid_lines AS (
    SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day AS raw_quantity, sale_day,
           CASE WHEN item_cnt_day < 0 THEN 0 ELSE item_cnt_day END AS quantity,
           strftime(sale_day, '%Y-%m') AS sale_month,
           datediff('month', DATE '2013-01-01', sale_day)::INT AS month_num,
           bool_or(received_at IS NULL) AS in_log,
           bool_or(received_at IS NOT NULL) AS in_feed
    FROM sent
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
      AND sale_day BETWEEN DATE '2013-01-01' AND DATE '2015-10-31'
      AND coalesce(item_price, 0) <= 100000 AND coalesce(item_cnt_day, 0) <= 1500
    GROUP BY ALL
),
clean AS (SELECT * FROM valid_lines WHERE in_log),
clean_feed AS (SELECT * FROM valid_lines WHERE in_feed),
calendar AS (
    SELECT n::INT AS month_num, strftime(DATE '2013-01-01' + to_months(n::INT), '%Y-%m') AS sale_month
    FROM range(34) AS numbers(n)
),
monthly AS (
    SELECT sale_month, month_num, shop_id, item_id, count(*) AS n_rows, coalesce(sum(quantity), 0) AS units,
           avg(item_price) AS avg_price,
           CASE WHEN avg(item_price) > 0 THEN log2(avg(item_price)) ELSE 0 END AS log_price
    FROM clean
    GROUP BY sale_month, month_num, shop_id, item_id
),
pairs AS (SELECT DISTINCT shop_id, item_id FROM clean),
history AS (
    SELECT shop_id, item_id, month_num, calendar.sale_month,
           coalesce(units, 0) AS units, coalesce(log_price, 0) AS log_price, avg_price, coalesce(n_rows, 0) AS n_rows
    FROM (SELECT shop_id, item_id, unnest(range(34))::INT AS month_num FROM pairs)
    JOIN calendar USING (month_num)
    LEFT JOIN monthly USING (shop_id, item_id, month_num)
),
learnable AS (SELECT * FROM history ANTI JOIN excluded_pairs USING (shop_id, item_id)),
requests AS (
    SELECT r.*, p.shop_id IS NULL AS is_cold
    FROM forecast_requests r LEFT JOIN pairs p ON p.shop_id = r.shop_id AND p.item_id = r.item_id
),
item_codes AS (
    SELECT item_id, category_group,
           (dense_rank() OVER (ORDER BY category_group) - 1)::INT AS item_category_common,
           (dense_rank() OVER (ORDER BY item_category_name) - 1)::INT AS item_category_code
    FROM (
        SELECT item_id, item_category_name, coalesce(new_name, split_part(item_category_name, '-', 1)) AS category_group
        FROM item_catalog
        JOIN item_categories USING (item_category_id)
        LEFT JOIN name_aliases ON alias_kind = 'category' AND raw_name = split_part(item_category_name, '-', 1)
    )
),
shop_words AS (
    SELECT shop_id, lower(nullif(regexp_extract(shop_name, '[^\pZ\t-\r\x{85}]+'), '')) AS word FROM shops
),
shop_codes AS (
    SELECT shop_id, city,
           CASE WHEN city IS NOT NULL THEN dense_rank() OVER (ORDER BY city NULLS LAST) - 1 END::INT AS city_code
    FROM (
        SELECT shop_id, coalesce(new_name, word) AS city
        FROM shop_words LEFT JOIN name_aliases ON alias_kind = 'city' AND raw_name = word
    )
),
wide_history AS (
    SELECT *
    FROM (
        SELECT shop_id, item_id,
               unnest(['cnt_', 'price_']) || replace(sale_month, '-', '_') AS name, unnest([units, log_price]) AS amount
        FROM history
    )
    PIVOT (sum(amount) FOR name IN (
        'cnt_2013_01', 'cnt_2013_02', 'cnt_2013_03', 'cnt_2013_04', 'cnt_2013_05', 'cnt_2013_06', 'cnt_2013_07',
        'cnt_2013_08', 'cnt_2013_09', 'cnt_2013_10', 'cnt_2013_11', 'cnt_2013_12', 'cnt_2014_01', 'cnt_2014_02',
        'cnt_2014_03', 'cnt_2014_04', 'cnt_2014_05', 'cnt_2014_06', 'cnt_2014_07', 'cnt_2014_08', 'cnt_2014_09',
        'cnt_2014_10', 'cnt_2014_11', 'cnt_2014_12', 'cnt_2015_01', 'cnt_2015_02', 'cnt_2015_03', 'cnt_2015_04',
        'cnt_2015_05', 'cnt_2015_06', 'cnt_2015_07', 'cnt_2015_08', 'cnt_2015_09', 'cnt_2015_10', 'price_2013_01',
        'price_2013_02', 'price_2013_03', 'price_2013_04', 'price_2013_05', 'price_2013_06', 'price_2013_07',
        'price_2013_08', 'price_2013_09', 'price_2013_10', 'price_2013_11', 'price_2013_12', 'price_2014_01',
        'price_2014_02', 'price_2014_03', 'price_2014_04', 'price_2014_05', 'price_2014_06', 'price_2014_07',
        'price_2014_08', 'price_2014_09', 'price_2014_10', 'price_2014_11', 'price_2014_12', 'price_2015_01',
        'price_2015_02', 'price_2015_03', 'price_2015_04', 'price_2015_05', 'price_2015_06', 'price_2015_07',
        'price_2015_08', 'price_2015_09', 'price_2015_10'
    ))
),
history_features AS (
    SELECT wide_history.*, item_category_common, item_category_code, city_code
    FROM wide_history LEFT JOIN item_codes USING (item_id) LEFT JOIN shop_codes USING (shop_id)
),
request_features AS (
    SELECT * EXCLUDE (category_group, city)
    FROM requests
    LEFT JOIN wide_history USING (shop_id, item_id)
    LEFT JOIN item_codes USING (item_id)
    LEFT JOIN shop_codes USING (shop_id)
),
trends AS (
    SELECT request_id, shop_id, item_id, is_cold,
           coalesce(round(regr_intercept(units, month_num - 34) FILTER (month_num >= 1), 6), 0) AS pred_34,
           coalesce(round(regr_intercept(units, month_num - 34) FILTER (month_num >= 23), 6), 0) AS pred_12,
           coalesce(round(regr_intercept(units, month_num - 34) FILTER (month_num >= 29), 6), 0) AS pred_6
    FROM requests LEFT JOIN history USING (shop_id, item_id)
    GROUP BY request_id, shop_id, item_id, is_cold
),
trend_forecast AS (
    SELECT trends.*,
           least(greatest(pred_34, 0), 20) AS clipped_34,
           least(greatest(pred_12, 0), 20) AS clipped_12,
           least(greatest(pred_6, 0), 20) AS clipped_6,
           (clipped_34 + clipped_12 + clipped_6) / 3 AS averaged,
           coalesce(override_cnt, averaged) AS overridden,
           CASE WHEN isnan(overridden) OR overridden < 0 THEN 0 ELSE overridden END AS floored,
           CASE WHEN is_cold THEN 0 ELSE floored END AS item_cnt_month
    FROM trends LEFT JOIN forecast_overrides USING (shop_id, item_id)
)
