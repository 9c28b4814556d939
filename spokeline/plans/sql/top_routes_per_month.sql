WITH counted AS (
    SELECT strftime(started_at, '%Y-%m') AS month_label, coalesce(member_casual = 'member', false) AS is_member,
           start_station_id, end_station_id, a.name AS start_name, b.name AS end_name, count(*) AS trips
    FROM trips JOIN stations a ON a.short_name = start_station_id JOIN stations b ON b.short_name = end_station_id
    WHERE started_at IS NOT NULL AND start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT month_label, is_member, row_number() OVER busiest AS route_rank, * EXCLUDE (month_label, is_member)
FROM counted
WINDOW busiest AS (PARTITION BY month_label, is_member ORDER BY trips DESC, start_station_id, end_station_id)
QUALIFY route_rank <= 10
