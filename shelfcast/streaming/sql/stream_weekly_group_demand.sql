SELECT week_end, coalesce(item_category_common, -1) AS item_category_common,
       count(*) AS n_lines, coalesce(sum(quantity), 0) AS units
FROM (SELECT *, sale_day + unnest(range(7))::INT AS week_end FROM clean_feed)
LEFT JOIN item_codes USING (item_id)
GROUP BY 1, 2
