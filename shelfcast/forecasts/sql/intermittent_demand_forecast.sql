WITH demands AS (
    SELECT *, coalesce(month_num - lag(month_num) OVER (PARTITION BY shop_id, item_id ORDER BY month_num), 1) AS gap
    FROM monthly WHERE units > 0
)
SELECT shop_id, item_id, len(sizes)::INT AS n_demands,
       list_reduce(sizes, lambda so_far, x: 0.9 * so_far + 0.1 * x) AS smoothed_size,
       list_reduce(gaps, lambda so_far, x: 0.9 * so_far + 0.1 * x) AS smoothed_interval,
       smoothed_size / smoothed_interval AS forecast
FROM (
    SELECT shop_id, item_id, list(units ORDER BY month_num) AS sizes, list(gap::DOUBLE ORDER BY month_num) AS gaps
    FROM demands GROUP BY ALL
)
