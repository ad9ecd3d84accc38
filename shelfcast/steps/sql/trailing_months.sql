SELECT 34 AS window_months, * FROM history_features
UNION ALL BY NAME
SELECT 12 AS window_months, COLUMNS('[a-z]$|_2014_1[12]$|_2015_') FROM history_features
UNION ALL BY NAME
SELECT 6 AS window_months, COLUMNS('[a-z]$|_2015_(0[5-9]|10)$') FROM history_features
