WITH profiles AS (
    SELECT shop_id, list_distinct([lower(word) FOR word IN regexp_extract_all(shop_name, '[\pL\p{Nd}]+')]) AS words,
           open_days
    FROM shops
    JOIN (SELECT shop_id, list(DISTINCT sale_day) AS open_days
          FROM clean WHERE quantity > 0 GROUP BY ALL) USING (shop_id)
)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS name_similarity,
       len(list_intersect(a.open_days, b.open_days))::INT AS shared_days
FROM profiles a JOIN profiles b ON a.shop_id < b.shop_id AND len(a.words) > 0 AND len(b.words) > 0
WHERE name_similarity >= 0.5 AND 5 * shared_days <= least(len(a.open_days), len(b.open_days))
