SELECT sale_month, shop_id, item_id, CASE WHEN bool_or(in_log) THEN 'updated' ELSE 'inserted' END AS change_kind,
       count(*) FILTER (NOT in_log) AS added_rows, count(*) AS n_rows, coalesce(sum(quantity), 0) AS item_cnt_month,
       avg(item_price) AS avg_price, CASE WHEN avg_price > 0 THEN log2(avg_price) ELSE 0 END AS log_price
FROM valid_lines
GROUP BY sale_month, shop_id, item_id
HAVING added_rows > 0
