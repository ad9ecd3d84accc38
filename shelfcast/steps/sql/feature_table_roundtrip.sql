SELECT * FROM history_features
