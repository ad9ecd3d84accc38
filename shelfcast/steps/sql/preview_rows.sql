SELECT * FROM request_features ORDER BY request_id LIMIT 5
