SELECT start_station_id, end_station_id, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
QUALIFY 1000 * estimated_trips >= total_trips
