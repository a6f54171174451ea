SELECT sk_d_vehicule, wall_clock::DATE AS local_date, count(*) AS read_count,
    count(*) FILTER (latitude = 0) AS no_fix, count(*) FILTER (plaque = 'NULL') AS no_plate,
    count(*) - count(DISTINCT (techno, micros, plaque, latitude, longitude)) AS repeats,
    count(*) FILTER (date_lecture <> wall_clock::DATE OR heure_lecture <> hour(wall_clock))
        AS wrong_calendar,
    count(*) - count(*) FILTER (abs(geom_point.x - lon) <= 1e-9 AND abs(geom_point.y - lat) <= 1e-9)
        AS wrong_point
FROM (SELECT *, timezone('America/Montreal', horodatage_lecture) AS wall_clock FROM timed_reads)
GROUP BY ALL
