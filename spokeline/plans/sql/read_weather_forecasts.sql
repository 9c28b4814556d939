WITH parsed AS (
    SELECT forecast_id, fetched_at, unnest(from_json(TRY_CAST(body AS JSON), '{
        "hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "precipitation": ["DOUBLE"],
                   "wind_speed_10m": ["DOUBLE"], "snowfall": ["DOUBLE"], "snow_depth": ["DOUBLE"]}}'),
        recursive := true)
    FROM weather_forecasts
)
SELECT forecast_id, fetched_at, strptime(unnest(time), '%Y-%m-%dT%H:%M') AS datetime,
       unnest(temperature_2m) AS temperature_2m, unnest(precipitation) AS precipitation_mm,
       unnest(wind_speed_10m) AS windspeed, unnest(snowfall) AS snowfall, unnest(snow_depth) AS snow_depth
FROM parsed
WHERE len(time) > 0
  AND len(time) = len(temperature_2m) AND len(time) = len(precipitation) AND len(time) = len(wind_speed_10m)
  AND len(time) = len(snowfall) AND len(time) = len(snow_depth)
  AND len(time) = list_unique([try_strptime(t, '%Y-%m-%dT%H:%M') FOR t IN time])
