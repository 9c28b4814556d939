WITH positions AS (
    SELECT short_name, version_no, lat, lon, valid_from
    FROM $station_change_history
    QUALIFY version_no = max(version_no) OVER (PARTITION BY short_name, valid_from)
    UNION ALL
    SELECT short_name, 0, lat, lon, TIMESTAMP '0001-01-01' FROM stations
)
SELECT ride_id, started_at, a.version_no AS start_version, b.version_no AS end_version,
       12742000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS euclidean_dist_m
FROM trips
ASOF JOIN positions a ON a.short_name = start_station_id AND started_at >= a.valid_from
ASOF JOIN positions b ON b.short_name = end_station_id AND started_at >= b.valid_from
