WITH stripped AS (
    SELECT line_id, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') || ',' AS line
    FROM upload_lines WHERE file_kind = 'catalog'
),
cut AS (
    SELECT line_id,
           [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^",]*),', 1)
           ] AS f
    FROM stripped WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",]*),){3}')
),
versions AS (
    SELECT try_cast(f[2] AS BIGINT) AS item_id, f[1] AS item_name, try_cast(f[3] AS BIGINT) AS item_category_id, line_id
    FROM cut
    WHERE regexp_full_match(f[2], '-?[0-9]+') AND item_id IS NOT NULL
      AND (f[3] IS NULL OR regexp_full_match(f[3], '-?[0-9]+') AND item_category_id IS NOT NULL)
    UNION ALL
    SELECT item_id, item_name, item_category_id, NULL FROM item_catalog
),
updated AS (FROM versions QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC NULLS LAST) = 1),
used AS (
    SELECT item_category_id, item_category_name AS full_name,
           coalesce(new_name, split_part(item_category_name, '-', 1)) AS group_name,
           min(turn) OVER (PARTITION BY coalesce(new_name, split_part(item_category_name, '-', 1))) AS group_turn,
           min(turn) OVER (PARTITION BY item_category_name) AS name_turn
    FROM (SELECT item_category_id, 0 AS turn FROM item_catalog UNION SELECT item_category_id, 1 FROM updated)
    JOIN item_categories USING (item_category_id)
    LEFT JOIN name_aliases ON alias_kind = 'category' AND raw_name = split_part(item_category_name, '-', 1)
),
numbered AS (
    SELECT DISTINCT item_category_id,
           (dense_rank() OVER (ORDER BY group_turn, group_name) - 1)::INT AS item_category_common,
           (dense_rank() OVER (ORDER BY name_turn, full_name) - 1)::INT AS item_category_code
    FROM used
)
SELECT u.item_id, now.item_category_common, now.item_category_code,
       CASE WHEN c.item_id IS NULL THEN 'inserted'
            WHEN now.item_category_code IS DISTINCT FROM earlier.item_category_code THEN 'recoded'
            ELSE 'unchanged' END AS change_kind
FROM updated u
LEFT JOIN numbered now ON now.item_category_id = u.item_category_id
LEFT JOIN item_catalog c ON c.item_id = u.item_id
LEFT JOIN numbered earlier ON earlier.item_category_id = c.item_category_id
