WITH RECURSIVE smoothed AS (
    SELECT shop_id, item_id, month_num, 1 AS n_months, unnest(range(1, 10)) / 10 AS alpha, units AS forecast,
           0::DOUBLE AS sse
    FROM (SELECT * FROM monthly QUALIFY month_num = min(month_num) OVER (PARTITION BY shop_id, item_id))
    UNION ALL
    SELECT h.shop_id, h.item_id, h.month_num, n_months + 1, alpha,
           forecast + alpha * (units - forecast), sse + pow(units - forecast, 2)
    FROM smoothed s JOIN history h ON h.shop_id = s.shop_id AND h.item_id = s.item_id AND h.month_num = s.month_num + 1
),
ends AS (SELECT *, min(sse) OVER (PARTITION BY shop_id, item_id) AS least_sse FROM smoothed WHERE month_num = 33)
SELECT shop_id, item_id, n_months, alpha, forecast
FROM ends
WHERE sse <= least_sse + 1e-9 * (1 + least_sse)
QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY alpha) = 1
