SELECT nullif(ride_id, '') AS ride_id, nullif(rideable_type, '') AS rideable_type, started_at, ended_at,
       start_station_id, end_station_id, nullif(member_casual, '') AS member_casual, source_month
FROM trips
WHERE start_station_id <> '' AND end_station_id <> ''
