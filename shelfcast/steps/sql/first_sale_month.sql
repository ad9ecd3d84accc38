SELECT shop_id, item_id, coalesce(min(date_block_num), 0) AS first_block FROM clean GROUP BY shop_id, item_id
