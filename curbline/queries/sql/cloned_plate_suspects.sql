SELECT sk_f_lect, lag(sk_f_lect) OVER plate AS previous_key, plaque,
    sqrt((x - lag(x) OVER plate) ^ 2 + (y - lag(y) OVER plate) ^ 2) AS distance_m,
    (micros - lag(micros) OVER plate) / 1e6 AS gap_seconds,
    sk_d_vehicule = lag(sk_d_vehicule) OVER plate AS same_vehicle
FROM located_reads
WHERE plaque <> 'NULL'
WINDOW plate AS (PARTITION BY plaque ORDER BY micros, sk_f_lect)
QUALIFY distance_m > 200 AND distance_m > 50 * gap_seconds
