SELECT split, count(ride_id) AS feature_rows, min(started_at) AS first_start, max(started_at) AS last_start,
       avg(log_duration) AS mean_log_duration
FROM (VALUES ('train', 2025), ('test', 2026)) AS splits (split, split_year)
LEFT JOIN $build_trip_features ON year(started_at) = split_year
GROUP BY split
