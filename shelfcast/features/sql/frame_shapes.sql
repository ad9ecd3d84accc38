WITH frame_rows AS (
    SELECT 'training' AS frame_name, 33 AS target, shop_id, item_id
    FROM pairs ANTI JOIN excluded_pairs USING (shop_id, item_id)
    UNION ALL
    SELECT 'scoring', 34, shop_id, item_id FROM forecast_requests
),
frames AS (SELECT window_months, unnest(['training', 'scoring']) AS frame_name
      FROM unnest([34, 12, 6]) w(window_months))
SELECT window_months, frame_name, count(shop_id) AS n_rows, 5 + 2 * (window_months - 1) AS n_features,
       count(shop_id) FILTER (NOT sold) AS n_idle
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM monthly m
        WHERE m.shop_id = f.shop_id AND m.item_id = f.item_id AND units > 0
          AND target - month_num BETWEEN 1 AND window_months - 1
    ) AS sold
    FROM frames LEFT JOIN frame_rows f USING (frame_name)
)
GROUP BY window_months, frame_name
