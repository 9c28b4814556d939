WITH events AS (
    SELECT start_station_id AS short_name, started_at AS moment, -1 AS change FROM trips
    UNION ALL
    SELECT end_station_id, ended_at, 1 FROM trips
), followed AS (
    SELECT *, moment::DATE AS trip_date,
           sum(change) OVER (PARTITION BY short_name, trip_date ORDER BY moment)::BIGINT AS balance
    FROM events
    WHERE moment IS NOT NULL AND short_name IN (SELECT short_name FROM stations)
)
SELECT short_name, trip_date, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       arrivals - departures AS net_arrivals, least(min(balance), 0) AS lowest_balance,
       greatest(max(balance), 0) AS highest_balance
FROM followed
GROUP BY short_name, trip_date
