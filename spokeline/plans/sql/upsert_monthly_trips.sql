WITH complete AS (
    SELECT DISTINCT * FROM trips WHERE COLUMNS(*) IS NOT NULL
), accepted AS (
    SELECT * FROM complete QUALIFY count(*) OVER (PARTITION BY source_month, ride_id) = 1
)
SELECT * FROM accepted QUALIFY source_month = max(source_month) OVER (PARTITION BY ride_id)
