WITH paused AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY plaque, segment ORDER BY micros, sk_f_lect)
        AS pause
    FROM road_reads
    WHERE plaque <> 'NULL'
), numbered AS (
    SELECT *, count(*) FILTER (pause > 10800000000)
        OVER (PARTITION BY plaque, segment ORDER BY micros, sk_f_lect) AS stay
    FROM paused
)
SELECT plaque, segment, min(horodatage_lecture) AS start_time, max(horodatage_lecture) AS end_time,
    (max(micros) - min(micros)) // 1000000 AS duration_seconds, count(*) AS read_count,
    count(*) FILTER (ind_infraction = 1) > 0 AS flagged
FROM numbered
GROUP BY plaque, segment, stay
