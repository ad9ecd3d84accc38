SELECT item_id, category_group FROM item_codes
