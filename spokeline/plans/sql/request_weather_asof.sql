WITH windows AS (SELECT request_id AS id, * FROM $request_forecast_hours)
SELECT * EXCLUDE (id)
FROM (SELECT DISTINCT request_id FROM trip_requests) LEFT JOIN $latest_weather ON id = request_id
