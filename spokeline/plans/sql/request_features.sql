WITH routes AS (SELECT * FROM $checked_requests WHERE status = 'ok')
SELECT request_id, coalesce(is_member, false) AS is_member, coalesce(is_ebike, false) AS is_ebike,
       hour(selected_time) AS hour, month(selected_time) AS month, isodow(selected_time) >= 6 AS is_weekend,
       hour(selected_time) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
       selected_time::DATE IN (SELECT date FROM $refresh_holidays WHERE holiday_type = 'federal') AS is_holiday,
       origin_h3_r8, dest_h3_r8, od_encoded, euclidean_dist_m, dist_ratio, weather.* EXCLUDE (request_id)
FROM $route_features JOIN $request_weather_asof AS weather USING (request_id)
