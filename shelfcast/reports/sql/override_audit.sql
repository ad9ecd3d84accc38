SELECT shop_id, item_id, coalesce(requested, 0) AS n_requests,
       CASE WHEN requested IS NULL THEN 'not_requested' WHEN latest IS NULL THEN 'cold'
            WHEN override_cnt < 0 OR isnan(override_cnt) THEN 'floored' ELSE 'applied' END AS status,
       CASE status WHEN 'not_requested' THEN NULL WHEN 'applied' THEN override_cnt ELSE 0 END AS final_cnt,
       coalesce(latest, 0) AS last_month_units, coalesce(usual, 0) AS mean_units_6
FROM forecast_overrides
LEFT JOIN (SELECT shop_id, item_id, count(*) AS requested FROM forecast_requests GROUP BY ALL) USING (shop_id, item_id)
LEFT JOIN (
    SELECT shop_id, item_id, arg_max(units, month_num) AS latest, avg(units) AS usual
    FROM history WHERE month_num >= 28 GROUP BY ALL
) USING (shop_id, item_id)
