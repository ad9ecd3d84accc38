SELECT item_id, item_category_id, item_category_name FROM item_catalog JOIN item_categories USING (item_category_id)
