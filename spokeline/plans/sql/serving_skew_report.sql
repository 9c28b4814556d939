WITH sites AS (
    SELECT location, arg_min(lat, datetime) AS site_lat, arg_min(lon, datetime) AS site_lon
    FROM weather_hours
    GROUP BY location
), nearest AS (
    SELECT short_name AS start_station_id, (
        SELECT location FROM sites
        ORDER BY sin(radians(site_lat - lat) / 2) ** 2
                 + cos(radians(lat)) * cos(radians(site_lat)) * sin(radians(site_lon - lon) / 2) ** 2, location
        LIMIT 1) AS location
    FROM stations
), trained AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM $usable_trips JOIN nearest USING (start_station_id)
), windows AS (
    SELECT *
    FROM (SELECT id, location, datetime - to_hours(unnest(range(24))) AS datetime FROM trained)
    JOIN weather_hours USING (location, datetime)
), differences AS (
    SELECT (started_at::DATE IN (SELECT date FROM $refresh_holidays WHERE holiday_type = 'federal'))::DOUBLE
               - is_holiday::DOUBLE AS is_holiday,
           s.actual_temp - t.actual_temp AS actual_temp, s.precipitation_mm - t.precipitation_mm AS precipitation_mm,
           s.windspeed - t.windspeed AS windspeed, s.snowfall - t.snowfall AS snowfall,
           s.snow_depth - t.snow_depth AS snow_depth, s.precip_last_3h - t.precip_last_3h AS precip_last_3h,
           s.mins_since_rain - t.mins_since_rain AS mins_since_rain
    FROM trained t LEFT JOIN $latest_weather s USING (id)
), noticeable AS (
    SELECT feature, if(abs(difference) <= 1e-6, 0, difference) AS difference
    FROM differences UNPIVOT INCLUDE NULLS (difference FOR feature IN (
        is_holiday, actual_temp, precipitation_mm, windspeed, snowfall, snow_depth, precip_last_3h, mins_since_rain))
)
SELECT feature, count(difference) AS compared, count(*) FILTER (difference <> 0) AS differing,
       avg(difference) AS mean_difference, avg(abs(difference)) AS mean_abs_difference,
       max(abs(difference)) AS max_abs_difference
FROM noticeable
GROUP BY feature
