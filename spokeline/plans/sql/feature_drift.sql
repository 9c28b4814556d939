WITH long AS (
    SELECT split, feature, value
    FROM $model_inputs UNPIVOT (value FOR feature IN (
        log_duration, euclidean_dist_m, dist_ratio, actual_temp, precipitation_mm, windspeed, snowfall, snow_depth,
        precip_last_3h, mins_since_rain))
), shares AS (
    SELECT *,
           count(*) FILTER (split = 'train') OVER below / nullif(count(*) FILTER (split = 'train') OVER whole, 0)
           - count(*) FILTER (split = 'test') OVER below / nullif(count(*) FILTER (split = 'test') OVER whole, 0) AS gap
    FROM long
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY round(value, 6))
)
SELECT feature, avg(value) FILTER (split = 'train') AS train_mean, avg(value) FILTER (split = 'test') AS test_mean,
       stddev_pop(value) FILTER (split = 'train') AS train_stddev,
       stddev_pop(value) FILTER (split = 'test') AS test_stddev, max(abs(gap)) AS ks_distance
FROM shares
GROUP BY feature
