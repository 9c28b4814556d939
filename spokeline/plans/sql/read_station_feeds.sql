WITH feeds AS (
    SELECT feed_id, fetched_at, TRY_CAST(body AS JSON) -> 'data' -> 'stations' AS listed
    FROM station_feeds
), elements AS (
    SELECT feed_id, fetched_at, unnest(from_json(listed, '["JSON"]')) AS station
    FROM feeds
    WHERE json_type(listed) = 'ARRAY'
)
SELECT feed_id, fetched_at,
       station ->> 'short_name' AS short_name,
       station ->> 'name' AS name,
       TRY_CAST(station ->> 'lat' AS DOUBLE) AS lat,
       TRY_CAST(station ->> 'lon' AS DOUBLE) AS lon
FROM elements
WHERE (station ->> 'short_name') <> ''
