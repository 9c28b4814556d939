SELECT request_id, status, start_lat, start_lon, end_lat, end_lon FROM $checked_requests
