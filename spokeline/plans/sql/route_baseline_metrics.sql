WITH predicted AS (
    SELECT split, log_duration AS y,
           coalesce(avg(log_duration) FILTER (split = 'train') OVER (PARTITION BY origin_h3_r8, dest_h3_r8, is_ebike),
                    avg(log_duration) FILTER (split = 'train') OVER ()) AS p,
           CASE WHEN exp(y) / 60 < 5 THEN 'under 5 min' WHEN exp(y) / 60 < 10 THEN '5–10 min'
                WHEN exp(y) / 60 < 20 THEN '10–20 min' WHEN exp(y) / 60 < 40 THEN '20–40 min'
                ELSE 'over 40 min' END AS bucket
    FROM $model_inputs
)
SELECT coalesce(bucket, 'all') AS trip_length_bucket, count(*) AS num_trips, avg(abs(p - y)) AS mae_log,
       median(abs(p - y)) AS median_absolute_error, sqrt(avg((p - y) ** 2)) AS rmse_log,
       100 * avg(abs(exp(p - y) - 1)) AS mape_pct, avg(exp(p) - exp(y)) / 60 AS avg_error_minutes,
       1 - rmse_log ** 2 / nullif(var_pop(y), 0) AS r2_score,
       1 - var_pop(p - y) / nullif(var_pop(y), 0) AS explained_variance
FROM predicted
WHERE split = 'test'
GROUP BY ROLLUP (bucket)
