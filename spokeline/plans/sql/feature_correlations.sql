SELECT nullif(corr(actual_temp, apparent_temp), 'NaN') AS corr_actual_vs_apparent,
       nullif(corr(snowfall, snow_depth), 'NaN') AS corr_snowfall_vs_snow_depth,
       nullif(corr(euclidean_dist_m, manhattan_dist_m), 'NaN') AS corr_euclidean_vs_manhattan
FROM $build_trip_features
