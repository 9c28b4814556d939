SELECT if(year(started_at) = 2025, 'train', 'test') AS split, ride_id, log_duration, is_member, is_ebike, hour, month,
       is_weekend, is_rush_hour, is_holiday, origin_h3_r8, dest_h3_r8, od_encoded, euclidean_dist_m, dist_ratio,
       actual_temp, precipitation_mm, windspeed, snowfall, snow_depth, precip_last_3h, mins_since_rain
FROM $build_trip_features
WHERE year(started_at) IN (2025, 2026)
