-- The weather features of each `id` in `windows`, which the enclosing statement defines.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datetime DESC) - 1 AS rows_back FROM windows
)
SELECT id, min(temperature_2m) FILTER (rows_back = 0) AS actual_temp,
       min(precipitation_mm) FILTER (rows_back = 0) AS precipitation_mm,
       min(windspeed) FILTER (rows_back = 0) AS windspeed, min(snowfall) FILTER (rows_back = 0) AS snowfall,
       min(snow_depth) FILTER (rows_back = 0) AS snow_depth,
       coalesce(sum(precipitation_mm) FILTER (rows_back BETWEEN 1 AND 3), 0) AS precip_last_3h,
       60 * coalesce(min(rows_back) FILTER (precipitation_mm > 0.1::DOUBLE), 0)::DOUBLE AS mins_since_rain
FROM numbered
GROUP BY id
