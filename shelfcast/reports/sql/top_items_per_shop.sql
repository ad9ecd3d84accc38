SELECT sale_month, shop_id, (row_number() OVER (of_shop ORDER BY units DESC, item_id))::INT AS item_rank,
       item_id, units, units / sum(units) OVER of_shop AS unit_share
FROM monthly
WHERE units > 0
WINDOW of_shop AS (PARTITION BY sale_month, shop_id)
QUALIFY item_rank <= 10
