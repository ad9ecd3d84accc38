WITH RECURSIVE reachable(shop_id, reached) AS (
    SELECT shop_id, merged_into FROM shop_merges
    UNION
    SELECT reachable.shop_id, merged_into FROM reachable JOIN shop_merges ON shop_merges.shop_id = reached
),
final_ids AS (SELECT * FROM reachable WHERE reached NOT IN (SELECT shop_id FROM shop_merges))
SELECT sale_month, final_id AS shop_id, item_id, count(*) AS n_rows,
       coalesce(sum(quantity), 0) AS item_cnt_month, avg(item_price) AS avg_price
FROM (
    SELECT DISTINCT coalesce(reached, shop_id) AS final_id,
           sale_date, date_block_num, item_id, item_price, raw_quantity, quantity, sale_month
    FROM clean LEFT JOIN final_ids USING (shop_id)
)
GROUP BY sale_month, final_id, item_id
