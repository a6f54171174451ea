WITH paused AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY sk_d_vehicule ORDER BY micros, sk_f_lect)
        AS pause
    FROM timed_reads LEFT JOIN plane_points USING (lon, lat)
    WHERE sk_d_vehicule NOT IN ('0', '1')
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 7200000000)
        OVER (PARTITION BY sk_d_vehicule ORDER BY micros, sk_f_lect) AS shift
    FROM paused
), stepped AS (
    SELECT *, sqrt(
        (x - lag(x IGNORE NULLS) OVER own) ^ 2 + (y - lag(y IGNORE NULLS) OVER own) ^ 2
    ) AS step
    FROM numbered
    WINDOW own AS (PARTITION BY sk_d_vehicule, shift ORDER BY micros, sk_f_lect)
)
SELECT sk_d_vehicule, shift::INTEGER AS shift_no, min(horodatage_lecture) AS start_time,
    max(horodatage_lecture) AS end_time, count(*) AS read_count,
    count(*) FILTER (ind_infraction = 1) AS infractions,
    count(DISTINCT nullif(plaque, 'NULL')) AS plates, coalesce(sum(step), 0) AS path_m
FROM stepped
GROUP BY ALL
