SELECT request_id, 'Start: ' || start_station AS start_label, 'End: ' || end_station AS end_label,
       [[start_lon, start_lat], [end_lon, end_lat]] AS path,
       (start_lat + end_lat) / 2 AS mid_lat, (start_lon + end_lon) / 2 AS mid_lon
FROM $checked_requests
WHERE status = 'ok'
