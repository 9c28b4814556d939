WITH segments AS (
    SELECT if(is_member, 'member', 'other') AS who, if(is_ebike, 'electric', 'other') AS what,
           CASE WHEN hour <= 5 THEN 'night' WHEN hour <= 10 THEN 'morning' WHEN hour <= 15 THEN 'midday'
                ELSE 'evening' END AS part,
           exp(log_duration) AS seconds, euclidean_dist_m
    FROM $build_trip_features
)
SELECT coalesce(who, 'all') AS rider, coalesce(what, 'all') AS bike, coalesce(part, 'all') AS hour_bucket,
       count(*) AS trips, 100 * count(*) / (SELECT count(*) FROM segments) AS pct_of_trips,
       avg(seconds) / 60 AS mean_minutes, sum(euclidean_dist_m) / 1000 AS total_km,
       3.6 * sum(euclidean_dist_m) / sum(seconds) AS speed_kmh
FROM segments
GROUP BY CUBE (who, what, part)
HAVING count(*) > 0
