SELECT *
FROM (SELECT DISTINCT * FROM $read_station_feeds WHERE lat IS NOT NULL AND lon IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY feed_id, short_name) = 1
