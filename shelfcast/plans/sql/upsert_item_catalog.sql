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
)
SELECT v.item_id, v.item_name, v.item_category_id,
       CASE WHEN c.item_id IS NULL THEN 'inserted'
            WHEN v.item_name IS DISTINCT FROM c.item_name OR v.item_category_id IS DISTINCT FROM c.item_category_id
            THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM versions v LEFT JOIN item_catalog c ON c.item_id = v.item_id
QUALIFY row_number() OVER (PARTITION BY v.item_id ORDER BY line_id DESC NULLS LAST) = 1
