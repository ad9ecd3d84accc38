SELECT item_id, item_category_common, item_category_code FROM item_codes
