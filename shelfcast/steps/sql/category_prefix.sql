SELECT item_id, split_part(item_category_name, '-', 1) AS category_group
FROM item_catalog JOIN item_categories USING (item_category_id)
