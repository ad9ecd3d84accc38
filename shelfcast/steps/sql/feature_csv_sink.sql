SELECT * FROM request_features
