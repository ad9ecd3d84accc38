SELECT window_months, frame_name, n_rows, n_other_columns + 2 * (window_months - 1) AS n_columns
FROM (
    SELECT unnest([34, 12, 6]) AS window_months, 'training' AS frame_name, count(*) AS n_rows, 6 AS n_other_columns
    FROM pairs ANTI JOIN excluded_pairs USING (shop_id, item_id)
    UNION ALL
    SELECT unnest([34, 12, 6]), 'scoring', count(*), 7 FROM forecast_requests
)
