SELECT location, datetime, precipitation_mm, is_rainy, precip_last_3h, mins_since_rain FROM $site_weather
