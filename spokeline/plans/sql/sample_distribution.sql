SELECT month, is_weekend,
       CASE WHEN hour <= 5 THEN 'night' WHEN hour <= 10 THEN 'morning' WHEN hour <= 15 THEN 'midday'
            ELSE 'evening' END AS hour_bucket,
       is_ebike, is_member, count(*) AS sampled_rows,
       round(100 * count(*) / sum(count(*)) OVER (), 4) AS pct_of_sample
FROM $stratified_tuning_sample
GROUP BY month, is_weekend, hour_bucket, is_ebike, is_member
