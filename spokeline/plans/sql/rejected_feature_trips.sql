WITH unusable AS (
    SELECT * FROM trips
    EXCEPT ALL
    SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, member_casual, source_month
    FROM $usable_trips
)
SELECT *, CASE
    WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'no_station'
    WHEN start_station_id NOT IN (SELECT short_name FROM stations)
      OR end_station_id NOT IN (SELECT short_name FROM stations) THEN 'unknown_station'
    WHEN strftime(started_at, '%Y-%m') = source_month AND date_trunc('hour', started_at)
      IN (SELECT datetime FROM weather_hours WHERE temperature_2m IS NOT NULL) THEN 'missing_value'
    ELSE 'no_weather_in_source_month' END AS reason
FROM unusable
