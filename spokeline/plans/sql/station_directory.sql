SELECT name, dense_rank() OVER (ORDER BY name) AS list_position, short_name, lat, lon,
       count(*) OVER (PARTITION BY name) AS station_count
FROM stations
WHERE name <> ''
QUALIFY short_name = max(short_name) OVER (PARTITION BY name)
