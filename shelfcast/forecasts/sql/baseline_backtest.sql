WITH guessed AS (
    SELECT sale_month, units,
           [0, lag(units) OVER in_time, avg(units) OVER (in_time ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
            lag(units, 12) OVER in_time] AS guesses
    FROM history
    WINDOW in_time AS (PARTITION BY shop_id, item_id ORDER BY month_num)
    QUALIFY month_num >= 12 AND sum(n_rows) OVER in_time > n_rows
)
SELECT target_month, rule_name, count(*) AS n_pairs, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM (
    SELECT sale_month AS target_month, unnest(['zero', 'last_month', 'mean_3', 'last_year']) AS rule_name,
           unnest(guesses) - units AS miss
    FROM guessed
)
GROUP BY ALL
