WITH counted AS (
    SELECT feature, cell, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM $model_inputs UNPIVOT (cell FOR feature IN (origin_h3_r8, dest_h3_r8))
    GROUP BY feature, cell
)
SELECT feature, cell,
       rank() OVER (PARTITION BY feature ORDER BY if(train_rows > 0, cell, NULL) NULLS LAST) - 1 AS code,
       train_rows, test_rows
FROM counted
