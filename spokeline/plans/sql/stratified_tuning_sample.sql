WITH train AS (SELECT * EXCLUDE (split) FROM $model_inputs WHERE split = 'train')
SELECT *
FROM train
WINDOW stratum AS (PARTITION BY month, is_weekend, hour <= 5, hour <= 10, hour <= 15, is_ebike, is_member)
QUALIFY row_number() OVER (stratum ORDER BY md5(ride_id), train) <= (count(*) OVER stratum + 9) // 10
