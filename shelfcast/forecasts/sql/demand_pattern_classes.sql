SELECT shop_id, item_id, count(*)::INT AS selling_months,
       round((34 - min(month_num)) / count(*), 9) AS mean_interval,
       round((count(*) * sum(units * units) - pow(sum(units), 2)) * 1e9 / pow(sum(units), 2)) / 1e9 AS cv2,
       CASE WHEN mean_interval < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN mean_interval < 1.32 THEN 'erratic'
            WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern_name
FROM monthly
WHERE units > 0
GROUP BY shop_id, item_id
