SELECT * FROM $weather_rolling_features
