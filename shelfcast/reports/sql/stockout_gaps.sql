WITH item_days AS (SELECT item_id, sale_day, sum(quantity) AS units FROM clean WHERE quantity > 0 GROUP BY ALL),
gaps AS (
    SELECT item_id, sale_day + 1 AS gap_start,
           lead(sale_day) OVER (PARTITION BY item_id ORDER BY sale_day) - 1 AS gap_end,
           (gap_end - gap_start + 1)::INT AS gap_days
    FROM item_days
)
SELECT item_id, gap_start, gap_end, gap_days, sum(units) / 28 * gap_days AS lost_units
FROM gaps JOIN item_days USING (item_id)
WHERE gap_days >= 14 AND gap_start - sale_day BETWEEN 1 AND 28
GROUP BY item_id, gap_start, gap_end, gap_days
HAVING count(*) >= 10
