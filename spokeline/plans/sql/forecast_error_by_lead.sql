SELECT datetime::DATE - fetched_at::DATE AS lead_days, count(*) AS hours,
       avg(f.temperature_2m - o.temperature_2m) AS temp_bias, avg(abs(f.temperature_2m - o.temperature_2m)) AS temp_mae,
       count(*) FILTER (f.precipitation_mm > 0.1::DOUBLE AND is_raining) AS rain_hits,
       count(*) FILTER (f.precipitation_mm <= 0.1::DOUBLE AND is_raining) AS rain_misses,
       count(*) FILTER (f.precipitation_mm > 0.1::DOUBLE AND NOT is_raining) AS false_alarms
FROM $read_weather_forecasts AS f JOIN $city_weather_hourly AS o USING (datetime)
WHERE datetime >= fetched_at
  AND f.temperature_2m + o.temperature_2m + f.precipitation_mm + o.precipitation_mm IS NOT NULL
GROUP BY lead_days
