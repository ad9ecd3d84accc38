SELECT request_id, shop_id, item_id, CASE
    WHEN shop_id NOT IN (SELECT shop_id FROM pairs) AND item_id NOT IN (SELECT item_id FROM pairs)
        THEN 'new_shop_and_item'
    WHEN shop_id NOT IN (SELECT shop_id FROM pairs) THEN 'new_shop'
    WHEN item_id NOT IN (SELECT item_id FROM pairs) THEN 'new_item'
    ELSE 'new_pair' END AS reason
FROM requests
WHERE is_cold
