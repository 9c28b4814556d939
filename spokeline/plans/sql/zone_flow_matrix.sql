WITH flows AS (
    SELECT origin_h3_r8, dest_h3_r8, count(*) AS trips, median(exp(log_duration)) AS median_seconds,
           avg(euclidean_dist_m) AS mean_dist_m, avg(is_ebike::INTEGER) AS ebike_share
    FROM $build_trip_features
    GROUP BY ALL
)
SELECT there.origin_h3_r8, there.dest_h3_r8, there.trips,
       there.trips / sum(there.trips) OVER (PARTITION BY there.origin_h3_r8) AS share_of_origin,
       coalesce(back.trips, 0) AS reverse_trips, there.median_seconds, there.mean_dist_m, there.ebike_share
FROM flows there
LEFT JOIN flows back ON back.origin_h3_r8 = there.dest_h3_r8 AND back.dest_h3_r8 = there.origin_h3_r8
