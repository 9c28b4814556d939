SELECT request_id, count(datetime) AS hours_found, count(*) FILTER (precipitation_mm > 0.1::DOUBLE) AS rainy_hours,
       min(datetime) AS first_hour, max(datetime) AS last_hour, min(temperature_2m) AS min_temp,
       max(temperature_2m) AS max_temp, sum(precipitation_mm) AS total_precipitation_mm
FROM (SELECT DISTINCT request_id FROM trip_requests) LEFT JOIN $request_forecast_hours USING (request_id)
GROUP BY request_id
