SELECT shop_id, item_id, peak_price,
       CASE WHEN peak_price > 0 THEN log2(peak_price) WHEN peak_price <= 0 THEN 0 END AS peak_log_price
FROM (SELECT * FROM pairs UNION SELECT shop_id, item_id FROM forecast_requests)
LEFT JOIN (SELECT shop_id, item_id, max(coalesce(avg_price, 0)) AS peak_price FROM history GROUP BY ALL)
USING (shop_id, item_id)
