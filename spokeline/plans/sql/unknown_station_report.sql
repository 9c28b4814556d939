WITH uses AS (
    SELECT start_station_id AS station_id, 'start' AS side, source_month FROM trips
    UNION ALL
    SELECT end_station_id, 'end', source_month FROM trips
), numbers AS (
    SELECT id, TRY_CAST(trim(id, ' ') AS DECIMAL(18, 9)) AS value, id IN (SELECT short_name FROM stations) AS listed
    FROM (SELECT station_id AS id FROM uses UNION SELECT short_name FROM stations)
    WHERE regexp_full_match(trim(id, ' '), '[0-9]{1,9}(\.[0-9]{1,9})?')
), guesses AS (
    SELECT used.id AS station_id, min(known.id) AS likely_station
    FROM numbers used JOIN numbers known ON known.value = used.value AND known.listed
    GROUP BY used.id
    HAVING count(*) = 1
)
SELECT station_id, count(*) FILTER (side = 'start') AS starts, count(*) FILTER (side = 'end') AS ends,
       min(source_month) AS first_month, max(source_month) AS last_month, likely_station
FROM uses LEFT JOIN guesses USING (station_id)
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT short_name FROM stations)
GROUP BY station_id, likely_station
