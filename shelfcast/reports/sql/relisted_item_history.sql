SELECT item_id, min(item_id) OVER namesakes AS family_id, count(*) OVER namesakes AS family_size,
       coalesce(units, 0) AS own_units, sum(coalesce(units, 0)) OVER namesakes AS family_units
FROM (SELECT item_id, [lower(word) FOR word IN regexp_extract_all(item_name, '[\pL\p{Nd}]+')] AS words
      FROM item_catalog)
LEFT JOIN (SELECT item_id, sum(units) AS units FROM monthly GROUP BY ALL) USING (item_id)
WHERE len(words) > 0
WINDOW namesakes AS (PARTITION BY words)
QUALIFY family_size > 1
