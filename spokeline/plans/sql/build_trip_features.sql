SELECT ride_id, log_duration, rideable_type, is_member, is_ebike, started_at, hour, is_weekend, is_rush_hour, month,
       is_holiday, origin_h3_r9, origin_h3_r8, origin_h3_r7, dest_h3_r9, dest_h3_r8, dest_h3_r7, od_pair_r9,
       od_pair_r8, od_encoded, euclidean_dist_m, manhattan_dist_m, dist_ratio, actual_temp, apparent_temp,
       precipitation_mm, is_raining, windspeed, snowfall, snow_depth, precip_last_3h, mins_since_rain
FROM $usable_trips
