WITH rides AS (
    SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros,
           median(micros) OVER route AS usual, count(*) OVER route AS route_rides
    FROM $upsert_monthly_trips
    WINDOW route AS (PARTITION BY start_station_id, end_station_id)
)
SELECT ride_id, start_station_id, end_station_id, micros / 1e6 AS seconds, usual / 1e6 AS median_seconds, route_rides,
       CASE WHEN micros > 3 * usual THEN 'slow' WHEN 3 * micros < usual THEN 'fast' END AS kind
FROM rides
WHERE route_rides >= 5 AND usual > 0 AND kind IS NOT NULL
