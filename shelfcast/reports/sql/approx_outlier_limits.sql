SELECT item_category_id, measure, len(sorted) AS n_values, n_over_limit,
       sorted[ceil(n_values * 0.5::DOUBLE)::BIGINT] AS p50,
       sorted[ceil(n_values * 0.99::DOUBLE)::BIGINT] AS p99,
       sorted[ceil(n_values * 0.999::DOUBLE)::BIGINT] AS p999
FROM (
    SELECT item_category_id, measure, list(amount ORDER BY amount) AS sorted,
           count(*) FILTER (amount > bound) AS n_over_limit
    FROM (
        SELECT coalesce(item_category_id, -1) AS item_category_id, unnest(['price', 'quantity']) AS measure,
               unnest([item_price, item_cnt_day]) AS amount, unnest([100000, 1500]) AS bound
        FROM raw_log LEFT JOIN item_catalog USING (item_id)
    )
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
