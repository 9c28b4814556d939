SELECT start_station_id, date_trunc('hour', started_at) AS hour_start, count(DISTINCT ride_id) AS departures,
       count(DISTINCT ride_id) FILTER (rideable_type = 'electric_bike') AS ebike_departures
FROM trips
WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND start_station_id IS NOT NULL
GROUP BY start_station_id, hour_start
