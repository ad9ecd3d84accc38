WITH recent AS (SELECT * FROM monthly LEFT JOIN item_catalog USING (item_id) WHERE month_num >= 31),
sums AS (
    SELECT request_id,
           (SELECT coalesce(sum(units), 0) FROM recent WHERE item_id = r.item_id) AS of_item,
           (SELECT coalesce(sum(units), 0) FROM recent WHERE item_category_id = i.item_category_id) AS of_category,
           (SELECT coalesce(sum(units), 0)
                 FROM recent WHERE item_category_id = i.item_category_id AND shop_id = r.shop_id)
               AS of_shelf,
           (SELECT coalesce(sum(units), 0) FROM recent WHERE shop_id = r.shop_id) AS of_shop,
           (SELECT sum(units) FROM recent) AS of_chain
    FROM forecast_requests r LEFT JOIN item_catalog i USING (item_id)
)
SELECT request_id, of_item / 3 AS item_forecast,
       CASE WHEN of_category > 0 THEN of_shelf / of_category WHEN of_chain > 0 THEN of_shop / of_chain ELSE 0 END
           AS shop_share,
       least(item_forecast * shop_share, 20) AS item_cnt_month
FROM sums
