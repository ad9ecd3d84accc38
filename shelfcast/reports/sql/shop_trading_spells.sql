WITH shop_days AS (
    SELECT shop_id, sale_day, sum(quantity) AS units,
           coalesce(sale_day - lag(sale_day) OVER (PARTITION BY shop_id ORDER BY sale_day) > 7, true) AS opens
    FROM clean WHERE quantity > 0 GROUP BY shop_id, sale_day
)
SELECT shop_id, first_day, max(sale_day) AS last_day, count(*)::INT AS trading_days, sum(units) AS units,
       last_day >= DATE '2015-10-25' AS is_current
FROM (SELECT *, max(sale_day) FILTER (opens) OVER (PARTITION BY shop_id ORDER BY sale_day) AS first_day FROM shop_days)
GROUP BY shop_id, first_day
