WITH paused AS (
    SELECT *, micros - lag(micros) OVER (
        PARTITION BY sk_d_vehicule, segment, side ORDER BY micros, sk_f_lect
    ) AS pause
    FROM road_reads
    WHERE side <> 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 120000000) OVER (
        PARTITION BY sk_d_vehicule, segment, side ORDER BY micros, sk_f_lect
    ) AS tour
    FROM paused
), laps AS (
    SELECT segment, side, sk_d_vehicule, min(horodatage_lecture) AS horodatage_tour,
        min(micros) AS began, list_distinct(list(nullif(plaque, 'NULL'))) AS plates
    FROM numbered
    GROUP BY segment, side, sk_d_vehicule, tour
), compared AS (
    SELECT *,
        CASE WHEN began - lag(began) OVER curb <= 10800000000 THEN lag(plates) OVER curb END
            AS earlier
    FROM laps
    WINDOW curb AS (PARTITION BY segment, side ORDER BY began, sk_d_vehicule)
)
SELECT segment, side, sk_d_vehicule, horodatage_tour, len(plates) AS cars,
    CASE WHEN earlier IS NOT NULL THEN len(list_intersect(plates, earlier)) END AS stayed,
    cars - stayed AS arrived, len(earlier) - stayed AS departed
FROM compared
