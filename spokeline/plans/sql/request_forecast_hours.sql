SELECT request_id, hours.*
FROM (SELECT DISTINCT * FROM trip_requests) JOIN $read_weather_forecasts AS hours USING (forecast_id)
WHERE datetime > selected_time - INTERVAL 24 HOURS AND datetime <= selected_time
