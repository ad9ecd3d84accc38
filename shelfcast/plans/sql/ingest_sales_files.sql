WITH stripped AS (
    SELECT line_id, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS line
    FROM upload_lines WHERE file_kind = 'sales'
),
cut AS (
    SELECT line_id,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') AS has_six,
           [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] AS f
    FROM stripped WHERE line NOT IN ('', 'date,date_block_num,shop_id,item_id,item_price,item_cnt_day')
),
checked AS (
    SELECT line_id, CASE WHEN has_six
        AND (f[2] IS NULL OR regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS INT) IS NOT NULL)
        AND (f[3] IS NULL OR regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL)
        AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL)
        AND (f[5] IS NULL OR regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'))
        AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?')) THEN f END AS f
    FROM cut
)
SELECT line_id, CASE WHEN f IS NULL THEN 'malformed' ELSE 'ok' END AS status, f[1] AS sale_date,
       f[2]::INT AS date_block_num, f[3]::BIGINT AS shop_id, f[4]::BIGINT AS item_id,
       f[5]::DOUBLE AS item_price, f[6]::DOUBLE AS item_cnt_day
FROM checked
