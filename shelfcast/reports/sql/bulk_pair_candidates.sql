SELECT shop_id, item_id, (count(*) FILTER (units > 20))::INT AS months_above,
       median(units) AS median_units, max(units) AS peak_units,
       (shop_id, item_id) IN (SELECT (shop_id, item_id) FROM excluded_pairs) AS is_excluded,
       (shop_id, item_id) IN (SELECT (shop_id, item_id) FROM forecast_overrides) AS has_override
FROM history
WHERE month_num >= 28
GROUP BY shop_id, item_id
HAVING months_above >= 3
