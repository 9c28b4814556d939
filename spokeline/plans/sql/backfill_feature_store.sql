WITH months AS (
    SELECT strftime(unnest(generate_series(DATE '2025-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)), '%Y-%m')
        AS month_label
)
SELECT month_label, count(ride_id) AS feature_rows, count(DISTINCT ride_id) AS rides,
       count(*) FILTER (is_member) AS member_rows, count(*) FILTER (is_raining) AS raining_rows,
       min(started_at) AS first_start, max(started_at) AS last_start,
       avg(log_duration) AS mean_log_duration, avg(euclidean_dist_m) AS mean_euclidean_dist_m
FROM months LEFT JOIN $build_trip_features ON strftime(started_at, '%Y-%m') = month_label
GROUP BY month_label
