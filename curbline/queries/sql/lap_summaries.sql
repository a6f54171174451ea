WITH laps AS (
    SELECT scope, sk_d_vehicule, segment, tour, min(horodatage_lecture) AS horodatage_tour,
        max(horodatage_lecture) AS end_time, count(*) AS read_count,
        count(DISTINCT nullif(plaque, 'NULL')) AS plates,
        last(distance_sur_segment ORDER BY micros, sk_f_lect)
            - first(distance_sur_segment ORDER BY micros, sk_f_lect) AS advance
    FROM lap_reads
    GROUP BY ALL
)
SELECT scope, sk_d_vehicule, segment, tour,
    row_number() OVER (PARTITION BY scope ORDER BY horodatage_tour, sk_d_vehicule, segment)
        AS id_tour,
    horodatage_tour, end_time, read_count, plates,
    CASE WHEN advance > 0.001 THEN 1 WHEN advance < -0.001 THEN -1 ELSE 0 END AS direction
FROM laps
