WITH counted AS (
    SELECT feature, value, count(*) FILTER (year(started_at) = 2025) AS train,
           count(*) FILTER (year(started_at) = 2026) AS test
    FROM $build_trip_features UNPIVOT (value FOR feature IN (
        origin_h3_r7, origin_h3_r8, origin_h3_r9, dest_h3_r7, dest_h3_r8, dest_h3_r9, od_pair_r8, od_pair_r9))
    GROUP BY feature, value
)
SELECT feature, count(*) FILTER (train > 0) AS train_values, count(*) FILTER (train = 1) AS single_values,
       median(train) FILTER (train > 0) AS median_rows, max(train) FILTER (train > 0) AS max_rows,
       coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS unseen_test_rows
FROM counted
GROUP BY feature
