WITH paused AS (
    SELECT *, micros - lag(micros) OVER (
        PARTITION BY sk_d_vehicule, plaque ORDER BY micros, sk_f_lect
    ) AS pause
    FROM timed_reads
), numbered AS (
    SELECT *, count(*) FILTER (pause > 10000000 OR plaque = 'NULL')
        OVER (PARTITION BY sk_d_vehicule, plaque ORDER BY micros, sk_f_lect) AS sighting
    FROM paused
)
SELECT first(sk_f_lect ORDER BY micros, sk_f_lect) AS sk_f_lect, sk_d_vehicule, plaque,
    min(horodatage_lecture) AS first_time, max(horodatage_lecture) AS last_time,
    count(*) AS read_count, max(ind_infraction) AS ind_infraction
FROM numbered
GROUP BY sk_d_vehicule, plaque, sighting
