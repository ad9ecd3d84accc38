WITH ages AS (
    SELECT item_id, launch, unnest(range(34 - launch))::INT AS age_months
    FROM (SELECT item_id, min(month_num) AS launch FROM clean WHERE quantity > 0 GROUP BY ALL)
    WHERE launch > 0
),
item_months AS (SELECT item_id, month_num, sum(units) AS units FROM monthly GROUP BY ALL)
SELECT item_category_id, age_months, count(*) AS n_items, count(*) FILTER (units > 0) AS n_selling,
       coalesce(sum(units), 0) / count(*) AS mean_units
FROM ages
JOIN item_catalog USING (item_id)
LEFT JOIN item_months m ON m.item_id = ages.item_id AND month_num = launch + age_months
WHERE item_category_id IS NOT NULL
GROUP BY item_category_id, age_months
