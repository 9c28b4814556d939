WITH routes AS (SELECT * FROM trips)
SELECT ride_id, started_at, start_station_id, end_station_id, euclidean_dist_m, manhattan_dist_m, dist_ratio
FROM $route_features
