SELECT short_name, name, lat, lon
FROM $accepted_feed_stations
QUALIFY rank() OVER (ORDER BY fetched_at DESC, feed_id DESC) = 1
