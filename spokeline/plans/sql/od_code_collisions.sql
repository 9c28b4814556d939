SELECT od_encoded::BIGINT AS od_code, count(DISTINCT od_pair_r9) AS pair_count,
       list_sort(list(DISTINCT od_pair_r9)) AS pairs, count(*) AS trips
FROM $trip_zone_pairs
GROUP BY od_code
HAVING pair_count > 1
