WITH zones AS (
    SELECT short_name, cell_r7 AS zone FROM $station_hex_cells
), leaving AS (
    SELECT zone, date_trunc('hour', started_at) AS datetime, count(*) AS departures
    FROM trips JOIN zones ON short_name = start_station_id
    GROUP BY ALL
), arriving AS (
    SELECT zone, date_trunc('hour', ended_at) AS datetime, count(*) AS arrivals
    FROM trips JOIN zones ON short_name = end_station_id
    GROUP BY ALL
)
SELECT zone, datetime, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals, temperature_2m,
       precipitation_mm, datetime::DATE IN (SELECT date FROM $refresh_holidays) AS is_holiday
FROM (SELECT *, unnest((SELECT list(DISTINCT zone) FROM zones)) AS zone FROM $city_weather_hourly)
LEFT JOIN leaving USING (zone, datetime)
LEFT JOIN arriving USING (zone, datetime)
