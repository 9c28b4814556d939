WITH refreshed AS (SELECT * FROM $refresh_stations)
SELECT ride_id, started_at, log_duration, od_pair_r9, euclidean_dist_m
FROM $build_trip_features
WHERE strftime(started_at, '%Y-%m') <> '2026-02'
UNION ALL
SELECT ride_id, started_at, log_duration, od_pair_r9, euclidean_dist_m
FROM (WITH stations AS (SELECT * FROM refreshed) SELECT * FROM $build_trip_features)
WHERE strftime(started_at, '%Y-%m') = '2026-02'
