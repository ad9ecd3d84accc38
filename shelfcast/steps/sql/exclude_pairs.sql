SELECT * FROM pairs EXCEPT SELECT shop_id, item_id FROM excluded_pairs
