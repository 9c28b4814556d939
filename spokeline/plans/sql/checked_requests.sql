WITH directory AS (SELECT * FROM $station_directory)
SELECT asked.*,
       CASE WHEN coalesce(start_station, '') = '' OR coalesce(end_station, '') = '' THEN 'missing_station'
            WHEN start_station = end_station THEN 'same_station'
            WHEN a.name IS NULL OR b.name IS NULL THEN 'unknown_station'
            WHEN selected_time IS NULL THEN 'missing_time'
            WHEN selected_time::DATE < requested_at::DATE THEN 'past_date'
            ELSE 'ok' END AS status,
       a.short_name AS start_station_id, a.lat AS start_lat, a.lon AS start_lon,
       b.short_name AS end_station_id, b.lat AS end_lat, b.lon AS end_lon
FROM (SELECT DISTINCT * FROM trip_requests) asked
LEFT JOIN directory a ON a.name = start_station
LEFT JOIN directory b ON b.name = end_station
