WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS earliest
), dated AS (
    SELECT *, earliest + CAST(coalesce((iso_weekday - isodow(earliest) + 7) % 7, 0) AS INTEGER) AS date
    FROM holiday_rules JOIN days ON month(earliest) = month_of_year AND day(earliest) = day_of_month
), listed AS (
    SELECT date, holiday_name AS name, calendar FROM dated
    UNION ALL
    SELECT date + if(isodow(date) = 6, -1, 1), holiday_name || ' (observed)', calendar
    FROM dated
    WHERE calendar = 'federal' AND iso_weekday IS NULL AND isodow(date) >= 6
)
SELECT DISTINCT date, name, year(date) AS year,
       if(date IN (SELECT date FROM listed WHERE calendar = 'federal'), 'federal', 'state') AS holiday_type
FROM listed
