WITH dates AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS trip_date
), counted AS (
    SELECT trip_date, count(started_at) AS trips, count(*) FILTER (member_casual = 'member') AS member_trips,
           count(*) FILTER (rideable_type = 'electric_bike') AS ebike_trips
    FROM dates LEFT JOIN trips ON started_at::DATE = trip_date
    GROUP BY trip_date
), weather AS (
    SELECT datetime::DATE AS trip_date, avg(temperature_2m) AS mean_temp,
           sum(precipitation_mm) AS total_precipitation_mm
    FROM $city_weather_hourly
    GROUP BY trip_date
)
SELECT counted.*, avg(trips) OVER (ORDER BY trip_date ROWS 6 PRECEDING) AS trips_7d_mean,
       lag(trips, 364) OVER (ORDER BY trip_date) AS trips_year_before,
       (SELECT min(holiday_type) FROM $refresh_holidays WHERE date = trip_date) AS holiday_type,
       mean_temp, total_precipitation_mm
FROM counted LEFT JOIN weather USING (trip_date)
