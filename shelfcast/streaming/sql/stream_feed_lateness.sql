SELECT received_day, shop_id, count(*) AS n_lines, count(*) - count(sale_day) AS n_bad_date,
       count(*) FILTER (received_day - sale_day > 1) AS n_late, max(received_day - sale_day)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE AS received_day FROM sent WHERE received_at IS NOT NULL)
GROUP BY received_day, shop_id
