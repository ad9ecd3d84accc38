SELECT shop_id, count(*) AS n_pairs, sum(forecast) AS forecast_units, sum(actual) AS actual_units,
       avg(pow(forecast - actual, 2)) AS mse
FROM (
    SELECT shop_id, item_id,
           least(coalesce(sum(quantity) FILTER (in_log AND month_num BETWEEN 28 AND 32), 0) / 5, 20) AS forecast,
           coalesce(sum(quantity) FILTER (in_feed AND month_num = 33), 0) AS actual
    FROM valid_lines GROUP BY shop_id, item_id
)
WHERE forecast > 0 OR actual > 0
GROUP BY shop_id
