SELECT datetime, avg(temperature_2m) AS temperature_2m, avg(apparent_temp) AS apparent_temp,
       avg(precipitation_mm) AS precipitation_mm, avg(windspeed) AS windspeed, avg(snowfall) AS snowfall,
       avg(snow_depth) AS snow_depth, avg(precip_last_3h) AS precip_last_3h, avg(mins_since_rain) AS mins_since_rain,
       coalesce(sum(precipitation_mm) / count(precipitation_mm) > 0.1::DOUBLE, false) AS is_raining
FROM $site_weather
GROUP BY datetime
