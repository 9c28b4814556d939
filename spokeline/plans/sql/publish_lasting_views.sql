WITH stages AS (SELECT * FROM (VALUES ('before', TIMESTAMP '2025-07-01'), ('after', 'infinity')) AS _(stage, cut)),
stored AS (SELECT * FROM stages JOIN $build_trip_features ON started_at < cut),
early_trips AS (SELECT * FROM trips WHERE started_at < TIMESTAMP '2025-07-01'),
shown AS (
    SELECT stage, if(year(started_at) = 2025, 'train', 'test') || unnest(['', '_input']) AS view_name, log_duration
    FROM stored WHERE year(started_at) IN (2025, 2026)
    UNION ALL SELECT 'after', 'tuning_sample', log_duration FROM $stratified_tuning_sample
    UNION ALL SELECT 'after', 'sample_distribution', NULL FROM $sample_distribution
    UNION ALL (
        WITH trips AS (SELECT * FROM early_trips)
        SELECT 'before', 'tuning_sample', log_duration FROM $stratified_tuning_sample
        UNION ALL SELECT 'before', 'sample_distribution', NULL FROM $sample_distribution)
), names AS (
    SELECT stage,
           unnest(['train', 'test', 'train_input', 'test_input', 'tuning_sample', 'sample_distribution']) AS view_name
    FROM stages
)
SELECT stage, view_name, count(shown.stage) AS row_count, avg(log_duration) AS mean_log_duration
FROM names LEFT JOIN shown USING (stage, view_name)
GROUP BY ALL
