WITH demand AS (
    SELECT date_trunc('hour', started_at) AS datetime, count(*) AS started FROM trips GROUP BY ALL
), classed AS (
    SELECT strftime(datetime, '%Y-%m %H') AS slot, isodow(datetime) >= 6 AS is_weekend, coalesce(started, 0) AS started,
           CASE WHEN snowfall > 0 THEN 'snow' WHEN is_raining THEN 'rain' WHEN precip_last_3h > 0 THEN 'after_rain'
                ELSE 'dry' END AS weather
    FROM $city_weather_hourly LEFT JOIN demand USING (datetime)
    WHERE precipitation_mm IS NOT NULL AND snowfall IS NOT NULL
), usual AS (
    SELECT slot, is_weekend, avg(started) AS expected FROM classed WHERE weather = 'dry' GROUP BY ALL
)
SELECT weather, is_weekend, count(*) AS hours, sum(started)::BIGINT AS trips, sum(expected) AS expected_trips,
       sum(started) / nullif(sum(expected), 0) AS demand_ratio
FROM classed JOIN usual USING (slot, is_weekend)
GROUP BY weather, is_weekend
