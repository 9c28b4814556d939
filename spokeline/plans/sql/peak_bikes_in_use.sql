WITH rides AS (
    SELECT started_at, ended_at FROM $upsert_monthly_trips WHERE ended_at > started_at
), moments AS (
    SELECT DISTINCT started_at::DATE AS trip_date, unnest([started_at, started_at::DATE::TIMESTAMP]) AS moment
    FROM rides
), levels AS (
    SELECT trip_date, moment, count(started_at) AS under_way, count(*) FILTER (started_at = moment) AS starting
    FROM moments LEFT JOIN rides ON started_at <= moment AND moment < ended_at
    GROUP BY ALL
)
SELECT trip_date, sum(starting)::BIGINT AS rides_started, arg_min(under_way - starting, moment) AS carried_over,
       max(under_way) AS peak_rides, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
GROUP BY trip_date
