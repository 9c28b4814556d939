-- Distances and zones for each row of `routes`, which the enclosing statement defines.
WITH places AS (
    SELECT *, radians(lat) AS phi, radians(lon) AS lam FROM stations JOIN $station_hex_cells USING (short_name)
)
SELECT routes.*,
       a.cell_r9 AS origin_h3_r9, a.cell_r8 AS origin_h3_r8, a.cell_r7 AS origin_h3_r7,
       b.cell_r9 AS dest_h3_r9, b.cell_r8 AS dest_h3_r8, b.cell_r7 AS dest_h3_r7,
       a.cell_r9 || '_' || b.cell_r9 AS od_pair_r9, a.cell_r8 || '_' || b.cell_r8 AS od_pair_r8,
       (((('0x' || left(md5(od_pair_r9), 16))::UBIGINT::UHUGEINT << 64)
         + ('0x' || right(md5(od_pair_r9), 16))::UBIGINT) % 1000000)::DOUBLE AS od_encoded,
       12742000 * asin(sqrt(sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2))
           AS euclidean_dist_m,
       6371000 * abs(b.phi - a.phi) + 12742000 * asin(abs(cos(a.phi) * sin((b.lam - a.lam) / 2))) AS manhattan_dist_m,
       if(manhattan_dist_m > 0, euclidean_dist_m / manhattan_dist_m, 1) AS dist_ratio
FROM routes
JOIN places a ON a.short_name = start_station_id
JOIN places b ON b.short_name = end_station_id
