SELECT * FROM item_codes
