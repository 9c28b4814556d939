WITH clock AS (
    SELECT unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS tick FROM weather_hours
), uncovered AS (
    SELECT tick, tick - to_hours(row_number() OVER (ORDER BY tick)) AS run,
           tick NOT IN (SELECT datetime FROM weather_hours) AS absent
    FROM clock
    WHERE tick NOT IN (SELECT datetime FROM weather_hours WHERE temperature_2m IS NOT NULL)
), gaps AS (
    SELECT min(tick) AS gap_start, max(tick) + INTERVAL 1 HOUR AS gap_end, count(*) AS gap_hours,
           count(*) FILTER (absent) AS absent_hours
    FROM uncovered
    GROUP BY run
)
SELECT *, (SELECT count(*) FROM trips WHERE started_at >= gap_start AND started_at < gap_end) AS trips FROM gaps
