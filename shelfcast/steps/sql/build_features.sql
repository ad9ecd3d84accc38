SELECT * FROM request_features UNION ALL BY NAME SELECT * FROM history_features
