WITH lagged AS (
    SELECT 33 - month_num AS lag_months, unnest(['cnt', 'price']) AS measure, unnest([units, log_price]) AS x, label
    FROM learnable JOIN (SELECT shop_id, item_id, units AS label
          FROM history WHERE month_num = 33) USING (shop_id, item_id)
)
SELECT measure, lag_months, CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS correlation
FROM (SELECT unnest(['cnt', 'price']) AS measure, month_num AS lag_months FROM calendar WHERE month_num > 0)
LEFT JOIN lagged USING (measure, lag_months)
GROUP BY measure, lag_months
