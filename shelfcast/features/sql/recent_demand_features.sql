SELECT request_id,
       coalesce(sum(units) FILTER (month_num >= 31), 0) AS units_3,
       coalesce(sum(units) FILTER (month_num >= 28), 0) AS units_6,
       coalesce(sum(units) FILTER (month_num >= 22), 0) AS units_12,
       coalesce(sum(units), 0) AS units_34,
       (count(*) FILTER (month_num >= 22 AND units > 0))::INT AS selling_months_12,
       coalesce(stddev_pop(units) FILTER (month_num >= 22), 0) AS stddev_12,
       (DATE '2015-11-01' - max(last_sale))::INT AS days_since_sale
FROM forecast_requests
LEFT JOIN history USING (shop_id, item_id)
LEFT JOIN (SELECT shop_id, item_id, max(sale_day) AS last_sale FROM clean WHERE quantity > 0 GROUP BY ALL)
USING (shop_id, item_id)
GROUP BY request_id
