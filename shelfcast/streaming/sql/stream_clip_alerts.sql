SELECT sale_month, shop_id, item_id, min(sale_day) AS crossing_day,
       min(so_far) AS units_at_crossing, max(so_far) AS item_cnt_month
FROM (
    SELECT *, sum(quantity) OVER (PARTITION BY sale_month, shop_id, item_id ORDER BY sale_day) AS so_far
    FROM clean_feed ANTI JOIN forecast_overrides USING (shop_id, item_id)
)
WHERE so_far > 20
GROUP BY ALL
