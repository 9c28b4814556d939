WITH routes AS (SELECT * FROM trips)
SELECT ride_id, started_at, origin_h3_r9, origin_h3_r8, origin_h3_r7, dest_h3_r9, dest_h3_r8, dest_h3_r7,
       od_pair_r9, od_pair_r8, od_encoded
FROM $route_features
