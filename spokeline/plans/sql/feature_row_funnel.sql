WITH flagged AS (
    SELECT source_month,
           start_station_id IS NOT NULL AND end_station_id IS NOT NULL AS has_ids,
           start_station_id IN (SELECT short_name FROM stations)
               AND end_station_id IN (SELECT short_name FROM stations) AS has_stations,
           strftime(started_at, '%Y-%m') = source_month AND date_trunc('hour', started_at)
               IN (SELECT datetime FROM weather_hours WHERE temperature_2m IS NOT NULL) AS has_weather
    FROM trips
), usable AS (
    SELECT source_month, count(*) AS feature_rows FROM $usable_trips GROUP BY source_month
)
SELECT source_month, count(*) AS loaded, count(*) FILTER (has_ids) AS with_station_ids,
       count(*) FILTER (has_stations) AS with_stations, count(*) FILTER (has_stations AND has_weather) AS with_weather,
       with_stations - with_weather AS dropped_for_weather, coalesce(min(feature_rows), 0) AS kept
FROM flagged LEFT JOIN usable USING (source_month)
GROUP BY source_month
