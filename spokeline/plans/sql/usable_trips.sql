WITH routes AS (SELECT * FROM $timed_trips)
SELECT *, temperature_2m AS actual_temp
FROM $route_features
JOIN (SELECT * FROM $city_weather_hourly WHERE COLUMNS(*) IS NOT NULL) ON datetime = date_trunc('hour', started_at)
WHERE strftime(started_at, '%Y-%m') = source_month
  AND ride_id IS NOT NULL AND rideable_type IS NOT NULL AND log_duration IS NOT NULL
