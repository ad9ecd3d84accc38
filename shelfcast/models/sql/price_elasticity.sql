WITH observations AS (
    SELECT item_id, ln(avg(item_price)) AS x, ln(sum(quantity)) AS y
    FROM clean WHERE item_price > 0 AND quantity > 0 GROUP BY item_id, sale_month
),
centred AS (
    SELECT item_id, x - avg(x) OVER (PARTITION BY item_id) AS x, y - avg(y) OVER (PARTITION BY item_id) AS y
    FROM observations
)
SELECT item_category_id, count(DISTINCT item_id) AS n_items, count(*) AS n_observations,
       CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN item_catalog USING (item_id)
WHERE item_category_id IS NOT NULL
GROUP BY item_category_id
