WITH newest AS (
    SELECT * EXCLUDE (fetch_id, fetched_at)
    FROM $read_weather_archives
    QUALIFY rank() OVER (PARTITION BY location ORDER BY fetched_at DESC, fetch_id DESC) = 1
), series AS (
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT * FROM weather_hours WHERE location NOT IN (SELECT location FROM newest)
)
SELECT *
FROM (WITH weather_hours AS (SELECT * FROM series) SELECT * FROM $site_weather)
WHERE COLUMNS(*) IS NOT NULL
