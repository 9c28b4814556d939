WITH sized AS (
    SELECT short_name, unnest([7, 8, 9]) AS resolution, unnest([1200, 461, 174]) AS edge,
           6371000 * radians(lon + 73.98) * cos(radians(40.75)) AS x, 6371000 * radians(lat - 40.75) AS y
    FROM stations
), rounded AS (
    SELECT *, (sqrt(3) * x - y) / (3 * edge) AS q, 2 * y / (3 * edge) AS r, -q - r AS s,
           floor(q + 0.5)::BIGINT AS whole_q, floor(r + 0.5)::BIGINT AS whole_r, floor(s + 0.5)::BIGINT AS whole_s,
           [abs(whole_q - q), abs(whole_r - r), abs(whole_s - s)] AS moved,
           list_position(moved, list_max(moved)) AS moved_most,
           resolution || ':' || if(moved_most = 1, -whole_r - whole_s, whole_q)
                      || ':' || if(moved_most = 2, -whole_q - whole_s, whole_r) AS cell
    FROM sized
)
SELECT short_name, min(cell) FILTER (resolution = 7) AS cell_r7, min(cell) FILTER (resolution = 8) AS cell_r8,
       min(cell) FILTER (resolution = 9) AS cell_r9
FROM rounded
GROUP BY short_name
