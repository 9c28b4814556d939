WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY short_name ORDER BY fetched_at, feed_id) AS sighting,
           sighting - row_number() OVER (PARTITION BY short_name, name, lat, lon ORDER BY fetched_at, feed_id) AS run
    FROM $accepted_feed_stations
)
SELECT short_name, row_number() OVER in_order AS version_no, name, lat, lon, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER in_order AS valid_to, max(fetched_at) AS last_seen
FROM runs
GROUP BY short_name, name, lat, lon, run
WINDOW in_order AS (PARTITION BY short_name ORDER BY min(sighting))
