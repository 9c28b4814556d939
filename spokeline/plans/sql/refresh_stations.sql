SELECT short_name, name, lat, lon
FROM (SELECT * FROM $accepted_feed_stations UNION ALL BY NAME SELECT * FROM stations)
QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY fetched_at DESC NULLS LAST, feed_id DESC) = 1
