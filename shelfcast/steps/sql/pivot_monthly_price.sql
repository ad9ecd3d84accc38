SELECT *
FROM (
    SELECT shop_id, item_id, 'avg_price_' || replace(sale_month, '-', '_') AS name, coalesce(avg_price, 0) AS amount
    FROM history
)
PIVOT (sum(amount) FOR name IN (
    'avg_price_2013_01', 'avg_price_2013_02', 'avg_price_2013_03', 'avg_price_2013_04', 'avg_price_2013_05',
    'avg_price_2013_06', 'avg_price_2013_07', 'avg_price_2013_08', 'avg_price_2013_09', 'avg_price_2013_10',
    'avg_price_2013_11', 'avg_price_2013_12', 'avg_price_2014_01', 'avg_price_2014_02', 'avg_price_2014_03',
    'avg_price_2014_04', 'avg_price_2014_05', 'avg_price_2014_06', 'avg_price_2014_07', 'avg_price_2014_08',
    'avg_price_2014_09', 'avg_price_2014_10', 'avg_price_2014_11', 'avg_price_2014_12', 'avg_price_2015_01',
    'avg_price_2015_02', 'avg_price_2015_03', 'avg_price_2015_04', 'avg_price_2015_05', 'avg_price_2015_06',
    'avg_price_2015_07', 'avg_price_2015_08', 'avg_price_2015_09', 'avg_price_2015_10'
))
