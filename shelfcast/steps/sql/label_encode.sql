SELECT category_group, item_category_common, item_category_code, count(*) AS n_items FROM item_codes GROUP BY ALL
