WITH spells AS (
    SELECT *, coalesce(precipitation_mm > 0.1::DOUBLE, false) AS is_rainy,
           round(coalesce(lag(precipitation_mm, 3) OVER series, 0) + coalesce(lag(precipitation_mm, 2) OVER series, 0)
                 + coalesce(lag(precipitation_mm, 1) OVER series, 0), 2) AS precip_last_3h,
           count(*) FILTER (precipitation_mm > 0.1::DOUBLE) OVER series AS rains_so_far
    FROM weather_hours
    WINDOW series AS (PARTITION BY location ORDER BY datetime)
)
SELECT * EXCLUDE (rains_so_far),
       if(rains_so_far = 0, 0, 60 * (row_number() OVER (PARTITION BY location, rains_so_far ORDER BY datetime) - 1))
           ::DOUBLE AS mins_since_rain
FROM spells
