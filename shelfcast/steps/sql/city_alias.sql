SELECT city, count(DISTINCT shop_id) AS n_shops, count(request_id) AS n_requests
FROM shop_codes LEFT JOIN forecast_requests USING (shop_id)
GROUP BY ALL
