WITH samples AS (
    SELECT 33 - month_num AS lag_months, true AS is_training, units FROM learnable
    UNION ALL
    SELECT 34 - month_num, false, units FROM history JOIN forecast_requests USING (shop_id, item_id)
),
binned AS (
    SELECT *, (units > 0)::INT + (units > 1)::INT + (units > 2)::INT + (units > 5)::INT + (units > 20)::INT AS bin_num
    FROM samples
),
shares AS (
    SELECT lag_months,
           (count(*) FILTER (is_training) + 0.5::DOUBLE) / (sum(count(*) FILTER (is_training)) OVER of_lag + 3) AS t,
           (count(*) FILTER (NOT is_training) + 0.5::DOUBLE)
               / (sum(count(*) FILTER (NOT is_training)) OVER of_lag + 3) AS s
    FROM (SELECT month_num AS lag_months, unnest(range(6)) AS bin_num FROM calendar WHERE month_num > 0)
    LEFT JOIN binned USING (lag_months, bin_num)
    GROUP BY lag_months, bin_num
    WINDOW of_lag AS (PARTITION BY lag_months)
)
SELECT lag_months, training_mean, scoring_mean, psi
FROM (SELECT lag_months, sum((s - t) * ln(s / t)) AS psi FROM shares GROUP BY ALL)
LEFT JOIN (
    SELECT lag_months, avg(units) FILTER (is_training) AS training_mean,
           avg(units) FILTER (NOT is_training) AS scoring_mean
    FROM samples GROUP BY ALL
) USING (lag_months)
