SELECT *
FROM trips
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY source_month DESC, ended_at DESC, started_at DESC, start_station_id DESC, end_station_id DESC,
             rideable_type DESC, member_casual DESC) = 1
