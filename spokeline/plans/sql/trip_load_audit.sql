WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trips) AS copy_no FROM trips
), screened AS (
    SELECT *, CASE
        WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'no_station'
        WHEN ride_id IS NULL OR rideable_type IS NULL OR started_at IS NULL OR ended_at IS NULL
          OR member_casual IS NULL THEN 'missing_value'
        WHEN copy_no > 1 THEN 'repeated' END AS fault
    FROM numbered
), judged AS (
    SELECT *, coalesce(fault, CASE WHEN count(*) OVER (PARTITION BY fault, source_month, ride_id) > 1
                                   THEN 'conflicting' END) AS verdict
    FROM screened
), classed AS (
    SELECT *, coalesce(verdict, CASE WHEN row_number() OVER (PARTITION BY verdict, ride_id ORDER BY source_month) > 1
                                     THEN 'updated' ELSE 'inserted' END) AS class
    FROM judged
)
SELECT source_month, count(*) AS delivered,
       count(*) FILTER (class = 'no_station') AS no_station,
       count(*) FILTER (class = 'missing_value') AS missing_value,
       count(*) FILTER (class = 'repeated') AS repeated,
       count(*) FILTER (class = 'conflicting') AS conflicting,
       count(*) FILTER (class = 'updated') AS updated,
       count(*) FILTER (class = 'inserted') AS inserted,
       count(*) FILTER (strftime(started_at, '%Y-%m') < source_month) AS late_rows
FROM classed
GROUP BY source_month
