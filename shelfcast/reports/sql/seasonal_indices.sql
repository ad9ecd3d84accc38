WITH group_months AS (
    SELECT item_category_common, month_num, sum(units) AS units FROM history
    JOIN item_codes USING (item_id) GROUP BY ALL
),
trended AS (
    SELECT *, (avg(units) OVER (in_time ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
               + avg(units) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2 AS trend
    FROM group_months
    WINDOW in_time AS (PARTITION BY item_category_common ORDER BY month_num)
)
SELECT item_category_common, month_num % 12 + 1 AS month_of_year, count(ratio)::INT AS n_years,
       avg(ratio) AS seasonal_index
FROM (SELECT *, CASE WHEN month_num BETWEEN 6 AND 27 AND trend > 0 THEN units / trend END AS ratio FROM trended)
GROUP BY 1, 2
