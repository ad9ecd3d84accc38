SELECT * FROM shop_codes
