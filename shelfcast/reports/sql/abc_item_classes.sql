SELECT item_id, units, item_rank, so_far / everything AS running_share,
       CASE WHEN (so_far - units) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - units) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranked AS item_rank, sum(units) OVER ranked AS so_far, sum(units) OVER () AS everything
    FROM (SELECT item_id, sum(quantity) AS units FROM clean WHERE month_num >= 22 GROUP BY ALL HAVING units > 0)
    WINDOW ranked AS (ORDER BY units DESC, item_id)
)
