WITH parsed AS (
    SELECT fetch_id, fetched_at, unnest(from_json(TRY_CAST(body AS JSON), '{
        "location": {"name": "VARCHAR", "lat": "DOUBLE", "lon": "DOUBLE"},
        "hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "apparent_temperature": ["DOUBLE"],
                   "precipitation": ["DOUBLE"], "wind_speed_10m": ["DOUBLE"], "snowfall": ["DOUBLE"],
                   "snow_depth": ["DOUBLE"]}}'), recursive := true)
    FROM weather_archives
)
SELECT fetch_id, fetched_at, strptime(unnest(time), '%Y-%m-%dT%H:%M') AS datetime, name AS location, lat, lon,
       unnest(temperature_2m) AS temperature_2m, unnest(apparent_temperature) AS apparent_temp,
       unnest(precipitation) AS precipitation_mm, unnest(wind_speed_10m) AS windspeed,
       unnest(snowfall) AS snowfall, unnest(snow_depth) AS snow_depth
FROM parsed
WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND len(time) > 0
  AND len(time) = len(temperature_2m) AND len(time) = len(apparent_temperature)
  AND len(time) = len(precipitation) AND len(time) = len(wind_speed_10m)
  AND len(time) = len(snowfall) AND len(time) = len(snow_depth)
  AND len(time) = list_unique([try_strptime(t, '%Y-%m-%dT%H:%M') FOR t IN time])
