SELECT * EXCLUDE (sale_day) REPLACE (CASE WHEN item_cnt_day < 0 THEN 0 ELSE item_cnt_day END AS item_cnt_day),
       greatest(-item_cnt_day, 0) AS returned_units
FROM raw_log
