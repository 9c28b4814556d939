SELECT ride_id, started_at, log_duration, is_member, is_ebike, hour, month, is_weekend, is_rush_hour, is_holiday
FROM $timed_trips
