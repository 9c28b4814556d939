-- The model's features from the point of each request's forecast to its end station. Each end acts as a station.
WITH starts AS (
    SELECT forecast_id, TRY_CAST(TRY_CAST(body AS JSON) ->> 'latitude' AS DOUBLE) AS start_lat,
           TRY_CAST(TRY_CAST(body AS JSON) ->> 'longitude' AS DOUBLE) AS start_lon
    FROM weather_forecasts SEMI JOIN $read_weather_forecasts USING (forecast_id)
), routes AS (
    SELECT *, 'from ' || request_id AS start_station_id, 'to ' || request_id AS end_station_id
    FROM (SELECT request_id, is_member, is_ebike, selected_time, forecast_id, end_lat, end_lon FROM $checked_requests)
    JOIN starts USING (forecast_id)
    WHERE start_lat + start_lon + end_lat + end_lon IS NOT NULL AND selected_time IS NOT NULL
), measured AS (
    WITH stations AS (
        SELECT start_station_id AS short_name, start_lat AS lat, start_lon AS lon FROM routes
        UNION ALL SELECT end_station_id, end_lat, end_lon FROM routes
    )
    SELECT * FROM $route_features
)
SELECT request_id, coalesce(is_member, false) AS is_member, coalesce(is_ebike, false) AS is_ebike,
       hour(selected_time) AS hour, month(selected_time) AS month, isodow(selected_time) >= 6 AS is_weekend,
       hour(selected_time) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
       selected_time::DATE IN (SELECT date FROM $refresh_holidays WHERE holiday_type = 'federal') AS is_holiday,
       origin_h3_r8, dest_h3_r8, od_encoded, euclidean_dist_m, dist_ratio, weather.* EXCLUDE (request_id)
FROM measured JOIN $request_weather_asof AS weather USING (request_id)
