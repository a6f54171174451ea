WITH paused AS (
    SELECT *, epoch_us(horodatage_lecture) - lag(epoch_us(horodatage_lecture))
        OVER (PARTITION BY sk_d_vehicule, segment ORDER BY horodatage_lecture) AS pause
    FROM normalize_patrol_feed
    JOIN closest_roads ON lon = longitude::VARCHAR::DOUBLE AND lat = latitude::VARCHAR::DOUBLE
    WHERE edition = 'current' AND offset_m <= 10
), numbered AS (
    SELECT *, count(*) FILTER (pause > 120000000)
        OVER (PARTITION BY sk_d_vehicule, segment ORDER BY horodatage_lecture) AS tour
    FROM paused
)
SELECT sk_d_vehicule, segment, min(horodatage_lecture) AS horodatage_tour,
    max(horodatage_lecture) AS end_time, count(*) AS read_count,
    count(*) FILTER (ind_infraction = 1) AS infractions
FROM numbered
GROUP BY sk_d_vehicule, segment, tour
