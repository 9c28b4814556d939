SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
       ln(if(seconds < 1, 1, seconds)) AS log_duration,
       coalesce(member_casual = 'member', false) AS is_member,
       coalesce(rideable_type = 'electric_bike', false) AS is_ebike,
       hour(started_at) AS hour, month(started_at) AS month,
       coalesce(isodow(started_at) >= 6, false) AS is_weekend,
       coalesce(hour(started_at) IN (7, 8, 9, 17, 18, 19), false) AS is_rush_hour,
       coalesce(started_at::DATE IN (SELECT date FROM $refresh_holidays), false) AS is_holiday
FROM trips
