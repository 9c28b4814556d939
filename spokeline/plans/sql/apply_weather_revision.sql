WITH revised_series AS (
    SELECT * EXCLUDE (fetch_id, fetched_at)
    FROM (SELECT * FROM $read_weather_archives UNION ALL BY NAME SELECT * FROM weather_hours)
    WHERE location IN (SELECT location FROM weather_hours)
    QUALIFY rank() OVER (PARTITION BY location ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
), months AS (
    SELECT month_label,
           (SELECT count(DISTINCT location) FROM weather_hours)
           - (SELECT count(DISTINCT location) FROM revised_series WHERE strftime(datetime, '%Y-%m') = month_label)
               AS missing_sites
    FROM (SELECT DISTINCT source_month AS month_label FROM trips)
), original AS (
    SELECT strftime(started_at, '%Y-%m') AS month_label, * FROM $build_trip_features
), rebuilt AS (
    WITH weather_hours AS (SELECT * FROM revised_series)
    SELECT strftime(started_at, '%Y-%m') AS month_label, * FROM $build_trip_features
), stored AS (
    SELECT original.* FROM original JOIN months USING (month_label) WHERE missing_sites > 0
    UNION ALL
    SELECT rebuilt.* FROM rebuilt JOIN months USING (month_label) WHERE missing_sites = 0
)
SELECT month_label, if(missing_sites = 0, 'rebuilt', 'stopped') AS status, missing_sites,
       (SELECT count(*) FROM original WHERE original.month_label = months.month_label) AS rows_before,
       count(ride_id) AS rows_after, count(*) FILTER (is_raining) AS raining_rows,
       avg(actual_temp) AS mean_actual_temp, avg(mins_since_rain) AS mean_mins_since_rain
FROM months LEFT JOIN stored USING (month_label)
GROUP BY month_label, missing_sites
