SELECT sale_month, coalesce(item_category_id, -1) AS item_category_id, sum(sold) AS units,
       sum(returned) AS returned_units,
       count(*) AS n_pairs, count(*) FILTER (sold > 20) AS n_clipped, sum(greatest(sold - 20, 0)) AS clipped_units
FROM (
    SELECT sale_month, shop_id, item_id, coalesce(sum(quantity), 0) AS sold, sum(greatest(-raw_quantity, 0)) AS returned
    FROM clean GROUP BY sale_month, shop_id, item_id
)
LEFT JOIN item_catalog USING (item_id)
GROUP BY 1, 2
